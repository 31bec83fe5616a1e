"""Temporary views for ad hoc SQL on the trials and the standard reports."""

from pyspark.sql import SparkSession

from trialmill.plans.analysis import REPORTS
from trialmill.sources.trials_table import TrialsTable


def create_analyst_session(table: TrialsTable) -> SparkSession:
    """Create a session with a snapshot of the table as the `trials` view, plus a view per report.

    The new session copies the config of the table's session and leaves its temp views untouched.
    """
    session = table.spark.newSession()
    for key, value in table.spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    trials = TrialsTable(session, table.location).trials()
    trials.createOrReplaceTempView("trials")
    for name, report in REPORTS.items():
        report.run(trials).createOrReplaceTempView(name)
    return session
