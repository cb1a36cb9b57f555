"""tidewatch: security-topic analytics over a feed of short posts, on Spark.

The package turns a raw message feed into a digest of what the security
community is talking about: it decodes and de-duplicates messages, keeps posts
that carry a security keyword, cleans their text, computes hashed TF-IDF
features, clusters them with an online k-means model over sliding windows, and
stores the most central post of each cluster as a snapshot.  The same column
functions serve batch jobs, streaming jobs and the offline corpus preparation.

Layout:

* ``sources``   - table readers with declared schemas, lexicons, CSV hand-off.
* ``functions`` - column expressions (text cleaning, keyword rules, hashing).
* ``operators`` - DataFrame-to-DataFrame building blocks (features, k-means,
  windows, near-duplicates, sketches).
* ``plans``     - the jobs and queries, each a function of a table folder.
* ``streaming`` - Structured Streaming jobs over the feed.
"""

from tidewatch.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
