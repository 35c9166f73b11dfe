"""Storage that persists between runs: shared folders, catalog tables and the ledger of ingested files."""
