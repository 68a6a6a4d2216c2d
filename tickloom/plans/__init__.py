"""Predefined queries over a :class:`~tickloom.sources.dataset.Dataset` directory.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans only wire tables
to operators and jobs. A plan that writes tables or runs a stream uses a new scratch directory and
returns the output read back from it, so it never modifies its input.

Each plan whose result can be specified exactly has an independent reference implementation in an
adjacent SQL file of the same name; see :mod:`tickloom.plans.definitions`.
"""
