"""ledgerline: contract sales records as Spark DataFrame jobs.

Client contract records arrive as CSV, JSON or XML. Each record packs a net
price and a tax rate into one text field (``HTT_TVA``) and carries contract
metadata as JSON text (``MetaData``). The library splits and parses the price,
computes the tax-inclusive price ``TTC``, extracts the contract end date,
labels each contract ``Active`` or ``Expired`` on a chosen date, and builds
reports, data-quality checks, deduplication, streaming and approximate
analytics on top of those columns.

Layout:

* ``functions``  - Column expressions (Spark built-ins only).
* ``operators``  - DataFrame -> DataFrame transforms.
* ``sources``    - readers and writers for landed CSV, JSON and XML files.
* ``plans``      - whole jobs that read a folder of tables and return results.
* ``streaming``  - Structured Streaming forms of the jobs.
"""

DEFAULT_AS_OF = "2025-01-01"
