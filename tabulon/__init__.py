"""tabulon: Spark-native engine for statistical data cubes.

Long observation tables (table, item, classification members, period, value) are
landed from JSON services, merged into a current-value cell table, conformed
(periods, age bands, region names, hierarchies) and turned into indicator reports
(shares, ranks, growth rates, ratios, risk stages, subtotals) for every table and
segment in one distributed pass.

Layout:
  functions/  column expressions (cleaning, parsing, rounding, periods, ages)
  sources/    table readers, payload landing, fetching, report bundles
  operators/  DataFrame -> DataFrame building blocks
  plans/      report and job plans over the landed tables
  streaming/  Structured Streaming versions of the landing and merge jobs
"""

__version__ = "0.1.0"
