"""kopek: paid-advertising performance reports on Spark.

Cleans the ad-spend and CRM feeds, stacks them into one fact table, and
computes cost per click, conversion rate, cost per goal, cost per sale and
cost relative to revenue per day, week, month, source, product and
campaign, with yesterday compared against month to date or the last seven
days.  Money is exact decimal and integer arithmetic throughout, so results
do not depend on how the data is partitioned.

Entry points by task:

* :mod:`kopek.plans.jobs`: the fact table, the reports and the digest;
* :mod:`kopek.plans.run`: the whole daily run, writing every output;
* :mod:`kopek.plans.audits`: feed validation and reconciliation;
* :mod:`kopek.plans.history`: reports as earlier runs saw them, backfills;
* :mod:`kopek.streaming`: exports landed and tables kept current as they
  stream in;
* :mod:`kopek.sources`: feed tables and CSV files.
"""

__version__ = "0.1.0"
