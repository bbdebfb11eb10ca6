"""rigsync: validated spreadsheet ingest and keyed merges for oil-well tables on Spark.

Uploaded sheets arrive as rows of raw text cells. The library cleans and types them,
runs data-quality rules that reject a file or raise warnings, resolves well names to
ids and merges accepted rows into tenant tables by replace, upsert, patch,
insert-if-absent or interval flagging. Every step is a lazy DataFrame transformation,
so many files and many tenants are processed in one distributed job.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
