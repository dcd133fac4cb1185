"""Spark jobs for manually maintained stock and option portfolios.

``functions``  column expressions: symbols, money, market time, the buyback rule
``operators``  DataFrame transformations: matching, pricing, edits, reports
``sources``    tables, workbooks, CSV dumps, price documents, quote providers
``plans``      end-to-end batch jobs built from the three packages above
``streaming``  incremental jobs that update the same results as new files arrive
"""

__version__ = "0.1.0"
