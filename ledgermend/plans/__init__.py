"""Jobs: each reads the ledger tables under a base location and returns (and, for runs, writes) a result.

Every job has the signature ``job(spark, source) -> DataFrame`` where ``source`` is the folder
holding one ``<table>.parquet`` per ledger table.
"""
