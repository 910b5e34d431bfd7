"""issueflow: a Spark-native batch and streaming pipeline for issue-tracker activity.

Landed JSON records of issues, comments, labels and milestones are loaded into
bronze tables, typed and deduplicated into silver, published as a star schema of
dimensions and incrementally merged facts, and summarised into daily backlog,
lifecycle and reporting marts.  Data-quality checks gate the publication, and a
pluggable severity grader enriches pending issues across Spark partitions.

Every transformation is a plain ``DataFrame -> DataFrame`` function; the
``issueflow.jobs`` module wires them to table locations.
"""

__all__ = ["jobs"]
