"""Chat transcripts as training texts of a bounded length.

A conversation longer than the budget becomes several windows. Prefix sums of the turns'
tokens decide which whole turns a window takes. Each later window starts with the system turn
and the last few turns again; these repeats are marked, and the loss mask leaves them out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, AGAIN, END = "<|turn|>", "<|again|>", "<|end|>"
_OPENING = re.compile(r"[<\[\\]")
_ESCAPED = re.compile(r"([<\[\\])\\|\[n")
_TURN = re.compile(r"<\|(turn|again)\|>([^\n]*)\n(.*?)<\|end\|>\n", re.DOTALL)

WINDOW_SCHEMA = "conv_id {}, window long, text string, loss array<struct<start:int,end:int>>, tokens long, over_budget boolean"


def escape(text: str) -> str:
    """Put a backslash after every ``<``, ``[`` and backslash.

    Control strings such as ``</s>``, ``[INST]`` or ``<|end|>`` then can't stand in a text.
    """
    return _OPENING.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1] or "\n", text)


def word_tokens(text: Column) -> Column:
    """A quick token count: runs of word characters, and other marks one by one."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]"))


def chat_windows(turns: DataFrame, *, budget: int = 1024, history: int = 2, tokens: Column | None = None) -> DataFrame:
    """Format conversations (columns conv_id, turn, role, text) as windows of whole turns.

    One row per window: conv_id, window (from 0), text, loss (spans of code points that the
    loss covers), tokens and over_budget. A window takes as many new turns as the budget holds
    beside the system turn and up to ``history`` repeated turns; history gives way first. The
    system turn is the first one of that role; windows after the one it stands in start with it. A turn
    that is longer than the budget alone still stays whole, in a window marked over_budget.
    ``tokens`` counts a turn's tokens, by default words and marks in ``text``.

    Turns go by ``turn``, nulls first, and equal turns by role and text; repeated rows are
    repeated turns. A null role or text counts as empty. Only assistant texts are targets.
    Other columns are left out. Rows of a conversation are streamed in order, never gathered.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                        (tokens if tokens is not None else word_tokens(F.coalesce("text", F.lit("")))).cast("long").alias("tokens"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("conv_id", "role", "text", F.row_number().over(order).alias("number"),
                       F.sum(F.coalesce("tokens", F.lit(0)) + 3).over(running).alias("total"))  # 3 for the marks around a turn

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made, writer = [], None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.number == 1:
                    if writer:
                        made.append(writer.close())
                    writer = _Writer(row.conv_id, budget, history)
                done = writer.add(row.role, row.text, int(row.total))
                if done:
                    made.append(done)
            if made:
                yield pd.DataFrame(made, columns=_COLUMNS)
                made = []
        if writer:
            yield pd.DataFrame([writer.close()], columns=_COLUMNS)

    return rows.mapInPandas(run, WINDOW_SCHEMA.format(turns.schema["conv_id"].dataType.simpleString()))


_COLUMNS = ["conv_id", "window", "text", "loss", "tokens", "over_budget"]


class _Writer:
    """Cuts the turns of one conversation into windows; it holds the turns of one window."""

    def __init__(self, conv_id, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: tuple | None = None  # (role, text, tokens before it, tokens up to its end)
        self.repeated: list[tuple] = []  # turns of earlier windows, the system turn first
        self.new: list[tuple] = []
        self.total = self.windows = 0

    def _held(self) -> int:
        """Tokens of the open window, from differences of prefix sums. Only new turns are neighbours for sure."""
        return sum(end - start for *_, start, end in self.repeated) + (self.new[-1][3] - self.new[0][2] if self.new else 0)

    def add(self, role: str, text: str, total: int) -> tuple | None:
        turn, size, self.total = (role, text, self.total, total), total - self.total, total
        done = None
        if self.new and self._held() + size > self.budget:
            done = self.close()
            lead = [self.system] if self.system else []
            last = (self.repeated + self.new)[-self.history:] if self.history else []
            self.repeated, self.new = lead + [t for t in last if t is not self.system], []
            while len(self.repeated) > len(lead) and self._held() + size > self.budget:
                self.repeated.pop(len(lead))
        if role == "system" and not self.system:
            self.system = turn
        self.new.append(turn)
        return done

    def close(self) -> tuple:
        held, pieces, loss = self._held(), [], []
        for mark, turns in ((AGAIN, self.repeated), (TURN, self.new)):
            for role, text, _, _ in turns:
                pieces += [mark + escape(role).replace("\n", "[n") + "\n", escape(text), END + "\n"]
                if mark == TURN and role == "assistant" and text:
                    loss.append(len(pieces) - 2)
        ends = list(accumulate(map(len, pieces)))
        self.windows += 1
        return (self.conv_id, self.windows - 1, "".join(pieces), [{"start": ends[i] - len(pieces[i]), "end": ends[i]} for i in loss],
                held, held > self.budget)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn that a window holds for the first time."""
    for kind, role, body in _TURN.findall(text):
        if kind == "turn":
            yield unescape(role), unescape(body)


def transcript_digests(windows: DataFrame) -> DataFrame:
    """Read windows back: one row per conversation with digests of its turns and loss texts.

    Columns: conv_id, n_turns, turns_sha256 (role, newline, text, newline for every turn),
    loss_chars and loss_sha256 (the text under the loss mask, unescaped), formatted_chars and
    n_windows. Digests are built up window by window, so long conversations need no memory.
    """
    order = windows.select("conv_id", "window", "text", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "window")
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, made = None, []

        def result() -> tuple:
            conv_id, n, turns, chars, loss, formatted, count = state
            return conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), formatted, count

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.window == 0:
                    if state:
                        made.append(result())
                    state = [row.conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for role, text in read_turns(row.text):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                for span in row.loss:
                    text = unescape(row.text[span["start"]:span["end"]])
                    state[3] += len(text)
                    state[4].update(text.encode())
                state[5] += len(row.text)
                state[6] += 1
            if made:
                yield pd.DataFrame(made, columns=columns)
                made = []
        if state:
            yield pd.DataFrame([result()], columns=columns)

    kind = windows.schema["conv_id"].dataType.simpleString()
    return order.mapInPandas(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long")
