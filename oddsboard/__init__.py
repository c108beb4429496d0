"""Sportsbook odds analytics on Spark.

Landed odds feeds, stored board files and stored sportsbook pages become one long
quote table; the jobs line up the same bet across books, find the best price,
remove each book's margin and rank bets by value and expected return.

Subpackages:

* ``sources``   - readers of landed tables and stored documents, and the CSV sink
* ``functions`` - column expressions (odds maths, names, text and time helpers)
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - end-to-end jobs composed from the operators
* ``streaming`` - Structured Streaming versions of the ingest and refresh jobs
"""

__version__ = "0.1.0"
