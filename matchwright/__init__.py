"""matchwright: applicant-to-job matching as Spark DataFrame jobs.

The package turns raw posting, work-history, view and interest tables into
labeled applicant-job pairs, text vectors, match features, a trained match
model and ranked match scores.  Every step is a DataFrame-in, DataFrame-out
function so Catalyst can prune, push down and fuse the whole chain.

Sub-packages:

* ``sources``   -- reading raw tables, CSV exports and wide vector tables; sinks.
* ``functions`` -- ``Column`` helpers (text cleaning, date parsing, vector math).
* ``operators`` -- the matching operators (labels, sampling, profiles, features,
  models, ranking, quality reports, approximate summaries, text encoders).
* ``streaming`` -- Structured Streaming jobs over view and interest streams.
* ``plans``     -- runnable jobs that bind the operators to a folder of tables.
"""

__version__ = "0.1.0"
