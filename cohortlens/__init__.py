"""cohortlens: loan-performance cohort analytics on Spark.

The package turns a monthly loan-performance panel (one row per loan and
reporting month) into repurchase cohort reports: origination volumes,
quarterly and annual cumulative repurchase curves, trailing repurchase rates
and per-seller counts.  Every operator is a DataFrame-to-DataFrame function,
so the whole flow from raw delivered lines to the published reports runs as
Spark jobs.

Sub-packages:

- ``functions``: column expressions (month parsing, quarter keys, ages,
  rounding rules).
- ``sources``: the 108-field raw layout, raw-line parsing and validation,
  ZIP delivery reading, versioned table publishing and report files.
- ``operators``: the analytics (extracts, curves, trailing rates, seller
  views, chart series, data-quality audits, delivery checks, estimates).
- ``plans``: end-to-end jobs that read tables from a folder and compose the
  operators (refresh, upsert, partitioned export, stored SQL).
- ``streaming``: Structured Streaming versions of the ingest and counts.
"""

__version__ = "0.1.0"
