"""wikistow: a Spark engine that builds and maintains wiki page archives.

A wiki archive job lists a MediaWiki site's pages by namespace, fetches each
listed page's latest revision, sets failed fetches aside as rejects and upserts
the rest by page id into an archive table.  This package expresses every step
of that job as a DataFrame operator, so the whole job runs as Spark plans over
landed API responses, and the archive is kept as versioned Parquet.

Subpackages:

* ``sources``   - landed tables, the versioned archive store, snapshots,
                  SQLite shards and the live MediaWiki API.
* ``functions`` - column expressions: JSON decoding, URL escaping, UTC stamps,
                  and distributed ordered scans (ranks, running totals).
* ``operators`` - the job's steps as DataFrame -> DataFrame functions.
* ``plans``     - the steps composed into the archive job and its reports.
* ``streaming`` - the incremental refresh as a Structured Streaming query.
"""

__version__ = "0.1.0"
