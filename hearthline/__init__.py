"""hearthline: property-insurance analytics on Spark DataFrames.

The package loads and validates the insurer's twelve tables (customers,
houses, neighbourhood hazards, policies, coverages, claims and payments),
enforces the underwriting and payment rules on whole batches and streams,
derives computed columns such as a customer's age or the worth of a house's
contents, and produces the marketing, replacement-cost, risk and pricing
reports built on them.

Layout:
    sources    reading, typing, identity assignment, bulk load, views, files
    functions  column expressions shared by the jobs (key folding, money)
    operators  reusable DataFrame operators (rules, guarded writes, skew-safe
               joins, ordered scans, graph components, model fits)
    plans      the reports and analyses, one function per question
    streaming  Structured Streaming jobs over payment and claim streams
    jobs       every query as a function of (spark, data_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
