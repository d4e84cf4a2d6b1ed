"""stockroom: build and refresh a nested product catalog from flat feeds with Spark.

The package turns a product feed and a category tree into nested product
records, checks every feed row, and merges each daily snapshot into a stored,
versioned catalog. Everything is expressed as DataFrame operations so that
Catalyst plans the scans, joins and aggregations.

Layout:

* ``functions``  column rules (integer and decimal text, sizes, category
  codes, case folding) and the stored catalog schema;
* ``sources``    readers for the feeds, the CSV line parser and the
  versioned catalog store;
* ``operators``  DataFrame -> DataFrame steps: hierarchy, mapping, quality,
  de-duplication, merge and reports;
* ``plans``      jobs that read the tables of a data folder and run a whole
  question end to end;
* ``streaming``  the catalog refresh driven by a stream of feed rows.
"""

__version__ = "0.1.0"
