"""DataFrame operators: activity reports, filters, catalog search, page and
segment ingest, the comment store, text analytics and sentiment."""
