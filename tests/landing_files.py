"""Writing landing objects for tests."""

import os


def write_object(folder, name, text, *, crlf=False, bom=False):
    """Write one landing object; ``text`` uses \\n line ends, turned into CRLF on request."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    data = text.replace("\n", "\r\n") if crlf else text
    with open(path, "wb") as f:
        if bom:
            f.write("\ufeff".encode("utf-8"))
        f.write(data.encode("utf-8"))
    return path
