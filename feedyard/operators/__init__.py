"""Table operators: projection, filters, caps, aggregates, views, previews, zones."""
