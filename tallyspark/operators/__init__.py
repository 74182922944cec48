"""DataFrame -> DataFrame building blocks of the ledger jobs."""
