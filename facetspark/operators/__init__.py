"""DataFrame operators of the catalog: search, detail, ingest, sync, quality, accounts."""
