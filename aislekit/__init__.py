"""aislekit: retail and order analytics as Spark DataFrame jobs.

Every public function takes and returns Spark DataFrames (or paths and a
SparkSession at the edges), so Catalyst plans the whole job and nothing is
pulled through the driver.  Sub-packages:

* ``functions``  column expressions: parsing, text clean-up, money rounding,
  fingerprints and calendar parts;
* ``sources``    reading and writing tables, feed files and manifests;
* ``operators``  reusable relational building blocks: de-duplication,
  distributed global ordering, surrogate keys, slowly changing dimensions,
  ledgers and constraint checks;
* ``plans``      the business queries and jobs built from those blocks;
* ``streaming``  Structured Streaming versions of the sales ledger and
  hourly store windows.
"""

__version__ = "0.1.0"


def code_key() -> str:
    """A short hash of this package's source, so stored derived tables are
    rebuilt when the code that derives them changes."""
    import hashlib
    import pathlib

    root = pathlib.Path(__file__).parent
    digest = hashlib.sha256()
    for path in sorted(root.rglob("*.py")):
        digest.update(path.relative_to(root).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]
