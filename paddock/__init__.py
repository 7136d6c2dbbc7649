"""paddock: dated motor-racing deliveries turned into current tables and
season reports with Spark, drop by drop.

Start with ``paddock.plans.drops.load_feeds`` (load and report), the jobs in
``paddock.plans.queries`` and ``paddock.plans.table_jobs``, and the generic
operators in ``paddock.operators``.
"""
