"""quarry: retail, weather, revenue, text, integer and model jobs as Spark DataFrame functions.

Every job takes DataFrames (or paths) and returns a DataFrame; nothing is
collected to the driver except small, bounded results such as model
parameters.  Subpackages:

* ``sources``   - readers for delimited drop files, typed weather and tables
* ``functions`` - column expressions (strict parsing, money, words, factors)
* ``operators`` - reusable relational building blocks (top-k, ranges, upserts,
  sketches, splits)
* ``plans``     - the user-level jobs, one module per domain
* ``streaming`` - Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"
