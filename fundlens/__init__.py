"""fundlens: fund holdings and market price analytics on Apache Spark.

The package turns landed ETF holdings files, vendor price bars, trade prints
and ticker watchlists into clean, partitioned tables, and answers questions
such as how each fund position changed between two dates and at what average
price a fund built or reduced it.

Layout:
  functions/  column expressions (money, dates, symbols, time zones)
  sources/    readers for landed tables, CSV files and watchlists
  operators/  reusable DataFrame transformations (current file versions,
              positions, clean bars, as-of pricing, flows, trades)
  plans/      the user-facing queries, one function per question
  sinks/      table writers (append, partition overwrite, quarantine)
  streaming/  Structured Streaming versions of the loads
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
