"""Reports over the star schema: activity, response times, backlog views, labels,
milestones, repositories and severity grades.

Repositories are read from the ``/repos/<org>/<name>`` part of an API url.
Wherever a key can be hot (a pinned issue, a prolific bot, a popular label),
rows are aggregated on a finer key before they are joined or ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issueflow.functions import (
    date_key,
    decimal_order,
    duration,
    half_away_ratio,
    mean_of_two_rounded,
    repo_of_url,
)
from issueflow.operators.quantiles import middle_values
from issueflow.plans import gold as _gold
from issueflow.plans import silver as _silver


def _top_n(df: DataFrame, group_cols: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows per group under a total order, with a 1-based ``rank``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


# People and discussion ------------------------------------------------------------------------


def user_activity_summary(fact_issues: DataFrame, fact_comments: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Per user: issues opened, comments written, issues commented on, first and last activity."""
    issues = fact_issues.select(
        "user_id", F.lit(1).alias("i"), F.lit(0).alias("c"), F.lit(None).cast("string").alias("issue_id"), "created_at"
    )
    comments = fact_comments.select("user_id", F.lit(0).alias("i"), F.lit(1).alias("c"), "issue_id", "created_at")
    activity = (
        issues.unionByName(comments)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("i").cast("bigint").alias("issues_opened"),
            F.sum("c").cast("bigint").alias("comments"),
            F.count_distinct("issue_id").alias("issues_commented"),
            F.min("created_at").alias("first_activity_at"),
            F.max("created_at").alias("last_activity_at"),
        )
    )
    users = dim_users.where(F.col("user_id").isNotNull()).select("user_id", "username", "type", "site_admin")
    return activity.join(users, "user_id", "left").select(
        "user_id", "username", "type", "site_admin", "issues_opened", "comments", "issues_commented",
        "first_activity_at", "last_activity_at",
    )


def top_commenters_by_repo(silver_comments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the most comments in each repository (ties by numeric user id)."""
    counts = (
        silver_comments.where(F.col("user_id").isNotNull())
        .select(repo_of_url("issue_url").alias("repo"), "user_id")
        .where(F.col("repo").isNotNull())
        .groupBy("repo", "user_id")
        .agg(F.count(F.lit(1)).alias("comments"))
    )
    top = _top_n(counts, ["repo"], [F.col("comments").desc(), decimal_order("user_id").asc()], n)
    return top.select("repo", F.col("rank").cast("int"), "user_id", "comments")


def top_discussed_issues(lifecycle: DataFrame, fact_issues: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` issues with the most comments in each repository (ties by numeric issue id)."""
    urls = fact_issues.select("issue_id", repo_of_url("issue_url").alias("repo")).where(F.col("repo").isNotNull())
    rows = lifecycle.select("issue_id", "title", "comment_count", "unique_commenters").join(urls, "issue_id")
    top = _top_n(rows, ["repo"], [F.col("comment_count").desc(), decimal_order("issue_id").asc()], n)
    return top.select("repo", F.col("rank").cast("int"), "issue_id", "title", "comment_count", "unique_commenters")


def comment_activity_daily(fact_comments: DataFrame) -> DataFrame:
    """Per creation day: comments, distinct commenters, distinct issues and orphan comments."""
    return (
        fact_comments.where(F.col("created_date_key").isNotNull())
        .groupBy(F.col("created_date_key").alias("date_key"))
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.count_distinct("user_id").alias("commenters"),
            F.count_distinct("issue_id").alias("issues_discussed"),
            F.count(F.when(F.col("issue_id").isNull(), 1)).alias("orphan_comments"),
        )
    )


def first_responses(fact_issues: DataFrame, fact_comments: DataFrame) -> DataFrame:
    """Issues (not pull requests) with their first reply by someone other than the author.

    Comments are first reduced to one row per (issue, commenter), so a pinned
    issue with a huge thread joins as one row per participant.
    """
    issues = fact_issues.where(~F.col("is_pull_request")).select(
        "issue_id", F.col("user_id").alias("author_id"), "created_at", repo_of_url("issue_url").alias("repo")
    )
    per_user = (
        fact_comments.where(F.col("issue_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("issue_id", "user_id")
        .agg(F.min("created_at").alias("first_at"))
    )
    replies = (
        per_user.join(issues.select("issue_id", "author_id"), "issue_id")
        .where(~F.col("user_id").eqNullSafe(F.col("author_id")))
        .groupBy("issue_id")
        .agg(F.min("first_at").alias("first_response_at"))
    )
    out = issues.join(replies, "issue_id", "left")
    wait = F.unix_seconds(F.col("first_response_at")) - F.unix_seconds(F.col("created_at"))
    return out.withColumn("wait_seconds", wait)


def first_response_by_repo_month(fact_issues: DataFrame, fact_comments: DataFrame) -> DataFrame:
    """Per repository and creation month: issues, issues answered by others, exact median wait in hours."""
    resp = first_responses(fact_issues, fact_comments).where(F.col("repo").isNotNull())
    keys = ["repo", "month_start_date"]
    # Counts and the median both read this narrow projection; store it once.
    resp = resp.select(
        "repo", F.trunc(F.to_date("created_at"), "month").alias("month_start_date"), "first_response_at",
        "wait_seconds",
    ).checkpoint()
    counts = resp.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("issues"), F.count("first_response_at").alias("responded")
    )
    med = middle_values(resp, keys, "wait_seconds", materialized=True).select(
        *keys, mean_of_two_rounded(F.col("low"), F.col("high"), 3600).alias("median_response_hours")
    )
    return counts.join(med, keys, "left").select(*keys, "issues", "responded", "median_response_hours")


def unanswered_issues(fact_issues: DataFrame, fact_comments: DataFrame) -> DataFrame:
    """Open issues (not pull requests) that nobody but their author has commented on."""
    issues = fact_issues.where(F.col("closed_at").isNull() & ~F.col("is_pull_request")).select(
        "issue_id", "issue_url", "title", "created_at", F.col("user_id").alias("author_id")
    )
    per_user = (
        fact_comments.where(F.col("issue_id").isNotNull())
        .groupBy("issue_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = issues.join(per_user, "issue_id", "left")
    by_other = F.col("user_id").isNotNull() & ~F.col("user_id").eqNullSafe(F.col("author_id"))
    summary = joined.groupBy("issue_id", "issue_url", "title", "created_at").agg(
        F.max(F.when(by_other, 1).otherwise(0)).alias("answered"),
        F.sum(F.when(F.col("n").isNotNull() & ~by_other, F.col("n")).otherwise(0)).cast("bigint").alias(
            "author_comments"
        ),
    )
    return summary.where(F.col("answered") == 0).drop("answered")


def answered_issues(fact_issues: DataFrame, fact_comments: DataFrame) -> DataFrame:
    """Closed issues, pull requests included, that somebody other than their author has commented on."""
    closed = fact_issues.where("issue_id IS NOT NULL AND closed_at IS NOT NULL")
    users = fact_comments.where("issue_id IS NOT NULL AND user_id IS NOT NULL").groupBy("issue_id", "user_id").agg(F.lit(True).alias("commented"))
    others = closed.select("issue_id", F.col("user_id").alias("author_id")).join(users, "issue_id").where("NOT user_id <=> author_id")
    return closed.join(others.select("issue_id").distinct(), "issue_id", "left_semi")


REPLY_SECONDS = 7 * 86_400
ALERT = ["issue_id", "issue_url", "created_at", "reply_due_at"]


def overdue_replies(fact_issues: DataFrame, fact_comments: DataFrame, latest_load: Column) -> DataFrame:
    """Issues that nobody but their author answered within seven days, unless they were closed by then."""
    due = F.timestamp_micros(F.unix_micros("created_at") + REPLY_SECONDS * 1_000_000)
    issues = (fact_issues.where("issue_id IS NOT NULL AND created_at IS NOT NULL AND NOT is_pull_request").withColumn("reply_due_at", due)
              .where((F.col("reply_due_at") <= latest_load.cast("timestamp")) & (F.col("closed_at").isNull() | (F.col("closed_at") > F.col("reply_due_at")))))
    # The first comment of each user tells whether one came in time.
    replies = (fact_comments.where("issue_id IS NOT NULL AND user_id IS NOT NULL")
               .groupBy("issue_id", F.col("user_id").alias("replier")).agg(F.min("created_at").alias("replied_at")))
    answered = issues.join(replies, "issue_id").where("replied_at <= reply_due_at AND NOT replier <=> user_id").select("issue_id").distinct()
    return issues.join(answered, "issue_id", "left_anti").select(*ALERT)


def time_to_close_curve(fact_issues: DataFrame, latest_load: Column) -> DataFrame:
    """Per repository and age in days, the share of issues still open past that age.

    Issues that are open count as long as they have been watched, up to ``latest_load``, so young repositories don't
    look faster than they are (the Kaplan-Meier estimate).  Pull requests are left out.
    """
    day = 86_400_000_000
    end = F.coalesce(F.col("closed_at"), latest_load.cast("timestamp"))
    age = F.greatest(F.lit(0), F.floor((F.unix_micros(end) - F.unix_micros("created_at")) / F.lit(day))).cast("long")
    issues = fact_issues.where(F.col("created_at").isNotNull() & ~F.col("is_pull_request"))
    ages = (issues.select(repo_of_url("issue_url").alias("repo"), age.alias("days"), F.col("closed_at").isNotNull().alias("is_closed"))
            .where("repo IS NOT NULL").groupBy("repo", "days").agg(F.count("*").alias("issues"), F.count_if("is_closed").alias("closed")))
    by_age = Window.partitionBy("repo").orderBy("days")
    older = Window.partitionBy("repo").orderBy(F.col("days").desc())
    at_risk = ages.withColumn("at_risk", F.sum("issues").over(older)).where("closed > 0")
    return at_risk.select("repo", "days", "at_risk", "closed", F.product(1 - F.col("closed") / F.col("at_risk")).over(by_age).alias("open_share"))


def bot_comment_share(silver_comments: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Per repository: comments, comments by accounts of type ``Bot``, and their share."""
    per_user = (
        silver_comments.select(repo_of_url("issue_url").alias("repo"), "user_id")
        .where(F.col("repo").isNotNull())
        .groupBy("repo", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    types = dim_users.where(F.col("user_id").isNotNull()).select("user_id", "type")
    tagged = per_user.join(types, "user_id", "left")
    out = tagged.groupBy("repo").agg(
        F.sum("n").cast("bigint").alias("comments"),
        F.sum(F.when(F.col("type") == "Bot", F.col("n")).otherwise(0)).cast("bigint").alias("bot_comments"),
    )
    return out.withColumn("bot_share", half_away_ratio(F.col("bot_comments"), F.col("comments")))


def association_mix(silver_comments: DataFrame) -> DataFrame:
    """Per repository and author association: comments and distinct commenters."""
    return (
        silver_comments.select(repo_of_url("issue_url").alias("repo"), "author_association", "user_id")
        .where(F.col("repo").isNotNull())
        .groupBy("repo", "author_association")
        .agg(F.count(F.lit(1)).alias("comments"), F.count_distinct("user_id").alias("commenters"))
    )


def user_renames(user_lines: DataFrame) -> DataFrame:
    """Consecutive login changes per user, ordered by when each login first appeared.

    ``user_lines`` holds (user_id, username, ingestion_timestamp) for every version.
    """
    firsts = (
        user_lines.where(F.col("user_id").isNotNull() & F.col("username").isNotNull())
        .groupBy("user_id", "username")
        .agg(F.min("ingestion_timestamp").alias("seen_at"))
    )
    w = Window.partitionBy("user_id").orderBy("seen_at", "username")
    return (
        firsts.select(
            "user_id",
            F.lag("username").over(w).alias("old_login"),
            F.col("username").alias("new_login"),
            F.col("seen_at").alias("changed_seen_at"),
        )
        .where(F.col("old_login").isNotNull())
        .select("user_id", "old_login", "new_login", "changed_seen_at")
    )


def contributor_retention(fact_issues: DataFrame, fact_comments: DataFrame) -> DataFrame:
    """Per month in which users were first active, how many of them were active in it and in each later month.

    Activity is reduced to one row per user and month first, so a prolific bot costs no more than anyone else.
    """
    activity = fact_issues.select("user_id", "created_at").union(fact_comments.select("user_id", "created_at"))
    months = (activity.where("user_id IS NOT NULL AND created_at IS NOT NULL")
              .select("user_id", F.trunc("created_at", "month").alias("month")).distinct())
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    active = cohorts.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count("*").alias("active_users"))
    # Everyone is active in their first month.
    users = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_users", users).select(
        "cohort_month", "months_since", "cohort_users", "active_users", half_away_ratio(F.col("active_users"), F.col("cohort_users")).alias("retention"))


# Issues -------------------------------------------------------------------------------------------


def missing_comments_report(fact_issues: DataFrame, fact_comments: DataFrame) -> DataFrame:
    """Issues of which fewer comments have landed than the tracker itself counts."""
    landed = fact_comments.where(F.col("issue_id").isNotNull()).groupBy("issue_id").agg(F.count("*").alias("landed_comments"))
    counted = fact_issues.where("issue_id IS NOT NULL AND comments > 0").select("issue_id", "issue_url", F.col("comments").alias("tracker_comments"))
    return (counted.join(landed, "issue_id", "left").na.fill(0, ["landed_comments"])
            .withColumn("missing_comments", F.col("tracker_comments") - F.col("landed_comments")).where("missing_comments > 0")
            .select("issue_id", "issue_url", "tracker_comments", "landed_comments", "missing_comments"))


def stale_open_issues(fact_issues: DataFrame, as_of: Column, days: int = 90) -> DataFrame:
    """Open issues whose last update is more than ``days`` days before ``as_of``."""
    elapsed = F.unix_seconds(as_of.cast("timestamp")) - F.unix_seconds(F.col("updated_at"))
    return (
        fact_issues.where((F.col("state") == "open") & F.col("updated_at").isNotNull())
        .withColumn("_elapsed", elapsed)
        .where(F.col("_elapsed") > days * 86400)
        .select(
            "issue_id", "issue_url", "title", "updated_at",
            F.floor(F.col("_elapsed") / 86400).cast("bigint").alias("days_since_update"),
        )
    )


def reopened_issues(issue_versions: DataFrame, silver_issues: DataFrame) -> DataFrame:
    """Issues seen closed in one load and open again in a later load."""
    versions = issue_versions.where(F.col("issue_id").isNotNull()).select("issue_id", "state", "ingestion_timestamp")
    per_state = versions.select("issue_id", "state", "ingestion_timestamp").distinct()
    w = Window.partitionBy("issue_id")
    first_closed = F.min(F.when(F.col("state") == "closed", F.col("ingestion_timestamp"))).over(w)
    flagged = per_state.withColumn("first_closed_seen_at", first_closed)
    reopened = (
        flagged.where((F.col("state") == "open") & (F.col("ingestion_timestamp") > F.col("first_closed_seen_at")))
        .groupBy("issue_id", "first_closed_seen_at")
        .agg(F.min("ingestion_timestamp").alias("reopened_seen_at"))
    )
    current = silver_issues.select("issue_id", F.col("state").alias("current_state"))
    return reopened.join(current, "issue_id", "left").select(
        "issue_id", "first_closed_seen_at", "reopened_seen_at", "current_state"
    )


def orphan_comments(silver_comments: DataFrame, issue_by_url: DataFrame) -> DataFrame:
    """Comments whose issue url matches no landed issue (a null url included)."""
    return silver_comments.join(issue_by_url.select("issue_url"), "issue_url", "left_anti").select(
        "comment_id", "issue_url", "user_id", "created_at"
    )


def pull_request_share(silver_issues: DataFrame) -> DataFrame:
    """Per repository: records of the issue feed, pull requests, plain issues and open pull requests."""
    pr = F.col("is_pull_request")
    return (
        silver_issues.select(repo_of_url("issue_url").alias("repo"), "is_pull_request", "state")
        .where(F.col("repo").isNotNull())
        .groupBy("repo")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(pr, 1)).alias("pull_requests"),
            F.count(F.when(~pr, 1)).alias("issues"),
            F.count(F.when(pr & (F.col("state") == "open"), 1)).alias("open_pull_requests"),
        )
    )


def repo_summary(fact_issues: DataFrame, silver_comments: DataFrame, dim_issue_labels: DataFrame) -> DataFrame:
    """One headline row per repository with at least one issue or comment."""
    issues = fact_issues.select(
        "issue_id", repo_of_url("issue_url").alias("repo"), "is_pull_request", "closed_at", "milestone_id"
    ).where(F.col("repo").isNotNull())
    issue_side = issues.groupBy("repo").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count(F.when(F.col("is_pull_request"), 1)).alias("pull_requests"),
        F.count(F.when(F.col("closed_at").isNull(), 1)).alias("open_issues"),
        F.count_distinct("milestone_id").alias("milestones_used"),
    )
    label_side = (
        dim_issue_labels.where(F.col("label_id").isNotNull())
        .select("issue_id", "label_id").distinct()
        .join(issues.select("issue_id", "repo"), "issue_id")
        .groupBy("repo")
        .agg(F.count_distinct("label_id").alias("labels_used"))
    )
    comment_side = (
        silver_comments.select(repo_of_url("issue_url").alias("repo"), "user_id")
        .where(F.col("repo").isNotNull())
        .groupBy("repo")
        .agg(F.count(F.lit(1)).alias("comments"), F.count_distinct("user_id").alias("distinct_commenters"))
    )
    out = issue_side.join(comment_side, "repo", "full").join(label_side, "repo", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "repo",
        *[
            F.coalesce(F.col(c), zero).alias(c)
            for c in ["issues", "pull_requests", "open_issues", "comments", "distinct_commenters", "labels_used",
                      "milestones_used"]
        ],
    )


# Labels and milestones ----------------------------------------------------------------------------


def label_co_occurrence(dim_issue_labels: DataFrame) -> DataFrame:
    """Issues shared by each unordered pair of different labels.

    The self-join is on the issue, so it emits the label pairs of each issue;
    their number is bounded by the labels an issue can carry, not by the data.
    """
    links = dim_issue_labels.where(F.col("label_id").isNotNull()).select("issue_id", "label_id").distinct()
    a = links.select("issue_id", F.col("label_id").alias("label_a"))
    b = links.select("issue_id", F.col("label_id").alias("label_b"))
    pairs = a.join(b, "issue_id").where(decimal_order("label_a") < decimal_order("label_b"))
    return pairs.groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("issues"))


def _median_of_rounded_days(df: DataFrame, keys: list[str], seconds: str, materialized: bool = False) -> DataFrame:
    """Exact median of per-row day durations rounded to 6 places (mean of the two middle ones)."""
    mid = middle_values(df, keys, seconds, materialized=materialized)
    low = F.round(F.col("low").cast("decimal(30,0)") / F.lit(86400).cast("decimal(12,0)"), 6)
    high = F.round(F.col("high").cast("decimal(30,0)") / F.lit(86400).cast("decimal(12,0)"), 6)
    return mid.select(*keys, F.round((low + high) / F.lit(2), 6).cast("double").alias("median_resolution_days"))


def label_summary(dim_labels: DataFrame, dim_issue_labels: DataFrame, fact_issues: DataFrame) -> DataFrame:
    """Per label: issues carrying it, open ones, and the exact median resolution time in days."""
    links = dim_issue_labels.where(F.col("label_id").isNotNull()).select("label_id", "issue_id").distinct()
    facts = fact_issues.select(
        "issue_id", "closed_at",
        (F.unix_seconds(F.col("closed_at")) - F.unix_seconds(F.col("created_at"))).alias("res_seconds"),
    )
    carried = links.join(facts, "issue_id").checkpoint()
    counts = carried.groupBy("label_id").agg(
        F.count(F.lit(1)).alias("issues"), F.count(F.when(F.col("closed_at").isNull(), 1)).alias("open_issues")
    )
    med = _median_of_rounded_days(
        carried.where(F.col("closed_at").isNotNull()), ["label_id"], "res_seconds", materialized=True
    )
    out = dim_labels.select("label_id", "name").join(counts, "label_id", "left").join(med, "label_id", "left")
    return out.select(
        "label_id", "name",
        F.coalesce("issues", F.lit(0)).cast("bigint").alias("issues"),
        F.coalesce("open_issues", F.lit(0)).cast("bigint").alias("open_issues"),
        "median_resolution_days",
    )


def milestone_progress(dim_milestones: DataFrame, fact_issues: DataFrame, as_of: Column) -> DataFrame:
    """Per milestone: open and closed issues, share closed, and whether it is overdue with work left."""
    per = (
        fact_issues.where(F.col("milestone_id").isNotNull())
        .groupBy("milestone_id")
        .agg(F.count(F.lit(1)).alias("issues"), F.count("closed_at").alias("closed_issues"))
    )
    out = dim_milestones.select("milestone_id", "title", "state", "due_on").join(per, "milestone_id", "left")
    issues = F.coalesce("issues", F.lit(0)).cast("bigint")
    closed = F.coalesce("closed_issues", F.lit(0)).cast("bigint")
    out = out.select("milestone_id", "title", "state", "due_on", issues.alias("issues"), closed.alias("closed_issues"))
    out = out.withColumn("open_issues", F.col("issues") - F.col("closed_issues"))
    pct = F.when(F.col("issues") > 0, half_away_ratio(F.col("closed_issues") * 100, F.col("issues"), 2))
    overdue = F.coalesce((F.col("due_on") < as_of.cast("timestamp")) & (F.col("open_issues") > 0), F.lit(False))
    return out.select(
        "milestone_id", "title", "state", "due_on", "issues", "open_issues", "closed_issues",
        pct.alias("pct_closed"), overdue.alias("overdue"),
    )


def milestone_burndown_daily(fact_issues: DataFrame) -> DataFrame:
    """Per milestone and day of its span: issues created and closed so far, and open issues."""
    issues = fact_issues.where(F.col("milestone_id").isNotNull()).select(
        "milestone_id", F.to_date("created_at").alias("cd"), F.to_date("closed_at").alias("xd")
    )
    span = issues.groupBy("milestone_id").agg(
        F.min("cd").alias("start"), F.greatest(F.max("cd"), F.max("xd")).alias("end")
    ).where(F.col("start").isNotNull())
    days = span.select("milestone_id", F.explode(F.sequence("start", "end")).alias("full_date"))
    events = issues.select(
        "milestone_id",
        F.explode(
            F.array(
                F.struct(F.col("cd").alias("d"), F.lit(1).alias("c"), F.lit(0).alias("x")),
                F.struct(F.col("xd").alias("d"), F.lit(0).alias("c"), F.lit(1).alias("x")),
            )
        ).alias("e"),
    ).where(F.col("e.d").isNotNull())
    daily = events.groupBy("milestone_id", F.col("e.d").alias("full_date")).agg(
        F.sum("e.c").alias("c"), F.sum("e.x").alias("x")
    )
    w = Window.partitionBy("milestone_id").orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0)
    joined = days.join(daily, ["milestone_id", "full_date"], "left").na.fill(0, ["c", "x"])
    out = joined.select(
        "milestone_id",
        "full_date",
        F.sum("c").over(w).cast("bigint").alias("created_to_date"),
        F.sum("x").over(w).cast("bigint").alias("closed_to_date"),
    )
    return out.withColumn("open_issues", F.col("created_to_date") - F.col("closed_to_date"))


# Severity grades ----------------------------------------------------------------------------------


def severity_by_repo(severity_log: DataFrame, fact_issues: DataFrame) -> DataFrame:
    """Graded issues per repository and severity (exact text; null is its own group)."""
    graded = severity_log.select("issue_id", "severity").select("issue_id", "severity").distinct()
    issues = fact_issues.select("issue_id", repo_of_url("issue_url").alias("repo")).where(F.col("repo").isNotNull())
    return (
        graded.join(issues, "issue_id")
        .groupBy("repo", "severity")
        .agg(F.count_distinct("issue_id").alias("issues"))
    )


def severity_vs_resolution(severity_log: DataFrame, fact_issues: DataFrame) -> DataFrame:
    """Per severity: graded issues, closed ones, and the exact median resolution time in days."""
    graded = severity_log.select("issue_id", "severity").select("issue_id", "severity").distinct()
    facts = fact_issues.select(
        "issue_id", "closed_at",
        (F.unix_seconds(F.col("closed_at")) - F.unix_seconds(F.col("created_at"))).alias("res_seconds"),
    )
    rows = graded.join(facts, "issue_id").checkpoint()
    counts = rows.groupBy("severity").agg(
        F.count_distinct("issue_id").alias("graded"),
        F.count_distinct(F.when(F.col("closed_at").isNotNull(), F.col("issue_id"))).alias("closed"),
    )
    med = _median_of_rounded_days(
        rows.where(F.col("closed_at").isNotNull()), ["severity"], "res_seconds", materialized=True
    )
    return counts.join(med, counts["severity"].eqNullSafe(med["severity"]), "left").select(
        counts["severity"], "graded", "closed", "median_resolution_days"
    )


SEVERITY_LEVELS = ["critical", "high", "medium", "low"]


def invalid_severity_grades(severity_log: DataFrame) -> DataFrame:
    """Logged grades with a severity outside the four levels or a confidence outside 0..1."""
    bad_sev = ~F.coalesce(F.col("severity").isin(SEVERITY_LEVELS), F.lit(False))
    bad_conf = ~F.coalesce(F.col("confidence").between(0, 1), F.lit(False))
    problem = F.when(bad_sev & bad_conf, "both").when(bad_sev, "severity").when(bad_conf, "confidence")
    return severity_log.select(
        "issue_id", "severity", "confidence", "enriched_at", problem.alias("problem")
    ).where(F.col("problem").isNotNull())


# Approximate reports -------------------------------------------------------------------------------


def approx_distinct_commenters_daily(silver_comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per creation day: exact comments and a HyperLogLog estimate of distinct commenters."""
    return (
        silver_comments.where(F.col("created_at").isNotNull())
        .groupBy(date_key("created_at").alias("date_key"))
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.approx_count_distinct("user_id", rsd).cast("double").alias("commenters_estimate"),
        )
    )


def approx_resolution_quantiles(fact_issues: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per repository: closed issues and approximate 50th, 90th and 99th percentile resolution days."""
    closed = fact_issues.where(F.col("closed_at").isNotNull()).select(
        repo_of_url("issue_url").alias("repo"), duration("created_at", "closed_at", 86400).alias("d")
    ).where(F.col("repo").isNotNull())
    q = closed.groupBy("repo").agg(
        F.count(F.lit(1)).alias("closed_issues"), F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        "repo", "closed_issues", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"),
        F.col("q")[2].alias("p99_days"),
    )


def approx_first_response_quantiles(fact_issues: DataFrame, fact_comments: DataFrame, accuracy: int = 10000):
    """Per repository: answered issues and approximate median and 90th percentile wait in hours."""
    resp = first_responses(fact_issues, fact_comments).where(
        F.col("repo").isNotNull() & F.col("first_response_at").isNotNull()
    )
    q = resp.groupBy("repo").agg(
        F.count(F.lit(1)).alias("responded"), F.percentile_approx("wait_seconds", [0.5, 0.9], accuracy).alias("q")
    )
    return q.select(
        "repo", "responded", (F.col("q")[0] / F.lit(3600.0)).alias("p50_hours"),
        (F.col("q")[1] / F.lit(3600.0)).alias("p90_hours"),
    )



# Equivalent DuckDB SQL ---------------------------------------------------------------------------
# The reports stated in DuckDB SQL over the landed tables, used to test the Spark code.


_REPO = "nullif(regexp_extract({url}, '/repos/([^/]+/[^/]+)', 1), '')"
_ISSUES_WITH_FLAGS = (
    "SELECT *, coalesce(json_type(json_extract(raw_json, '$.pull_request')) NOT IN ('NULL'), false) "
    f"AS is_pull_request FROM ({_silver.duck_current('raw_issues', _silver.ISSUE_FIELDS)})"
)
_SECONDS = "(CAST(floor(epoch({b})) AS BIGINT) - CAST(floor(epoch({a})) AS BIGINT))"


def _repo(url: str) -> str:
    return _REPO.format(url=url)


def _secs(a: str, b: str) -> str:
    return _SECONDS.format(a=a, b=b)


def _round_ratio(num: str, den: str) -> str:
    """Integer ratio num/den (den > 0) rounded to 6 places half away from zero."""
    return f"(sign({num}) * ((abs({num}) * 2000000 + {den}) // (2 * {den})) / 1e6)"


_CTES = (
    f"f AS ({_gold.FACT_ISSUES_FULL_LOAD_SQL}), c AS ({_gold.FACT_COMMENTS_FULL_LOAD_SQL}), "
    f"sc AS ({_silver.SILVER_COMMENTS_SQL}), u AS ({_gold.DIM_USERS_SQL}), b AS ({_gold.DIM_ISSUE_LABELS_SQL}), "
    f"l AS ({_gold.DIM_LABELS_SQL}), fi AS ({_ISSUES_WITH_FLAGS})"
)

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH {_CTES},
ev AS (SELECT user_id, 1 AS i, 0 AS c, NULL AS issue_id, created_at FROM f
       UNION ALL SELECT user_id, 0, 1, issue_id, created_at FROM c)
SELECT ev.user_id, u.username, u.type, u.site_admin, CAST(sum(i) AS BIGINT) AS issues_opened,
       CAST(sum(ev.c) AS BIGINT) AS comments, count(DISTINCT ev.issue_id) AS issues_commented,
       min(ev.created_at) AS first_activity_at, max(ev.created_at) AS last_activity_at
FROM ev LEFT JOIN u ON u.user_id = ev.user_id WHERE ev.user_id IS NOT NULL
GROUP BY ev.user_id, u.username, u.type, u.site_admin
"""

TOP_COMMENTERS_BY_REPO_SQL = f"""
WITH {_CTES},
n AS (SELECT {_repo('issue_url')} AS repo, user_id, count(*) AS comments FROM sc
      WHERE user_id IS NOT NULL AND {_repo('issue_url')} IS NOT NULL GROUP BY 1, 2)
SELECT repo, CAST(rank AS INTEGER) AS rank, user_id, comments FROM (
  SELECT *, row_number() OVER (PARTITION BY repo ORDER BY comments DESC, CAST(user_id AS HUGEINT)) AS rank FROM n)
WHERE rank <= 10
"""

TOP_DISCUSSED_ISSUES_SQL = f"""
WITH {_CTES},
m AS (SELECT f.issue_id, f.title, {_repo('f.issue_url')} AS repo,
             (SELECT count(*) FROM c WHERE c.issue_id = f.issue_id) AS comment_count,
             (SELECT count(DISTINCT user_id) FROM c WHERE c.issue_id = f.issue_id) AS unique_commenters
      FROM f)
SELECT repo, CAST(rank AS INTEGER) AS rank, issue_id, title, comment_count, unique_commenters FROM (
  SELECT *, row_number() OVER (PARTITION BY repo ORDER BY comment_count DESC, CAST(issue_id AS HUGEINT)) AS rank
  FROM m WHERE repo IS NOT NULL)
WHERE rank <= 10
"""

COMMENT_ACTIVITY_DAILY_SQL = f"""
WITH {_CTES}
SELECT created_date_key AS date_key, count(*) AS comments, count(DISTINCT user_id) AS commenters,
       count(DISTINCT issue_id) AS issues_discussed, count(*) FILTER (WHERE issue_id IS NULL) AS orphan_comments
FROM c WHERE created_date_key IS NOT NULL GROUP BY 1
"""

_FIRST_RESPONSE = f"""
r AS (SELECT fi.issue_id, {_repo('fi.issue_url')} AS repo, fi.created_at,
             (SELECT min(c.created_at) FROM c WHERE c.issue_id = fi.issue_id AND c.user_id IS NOT NULL
                AND c.user_id IS DISTINCT FROM fi.user_id) AS first_response_at
      FROM fi WHERE NOT fi.is_pull_request)
"""

FIRST_RESPONSE_BY_REPO_MONTH_SQL = f"""
WITH {_CTES}, {_FIRST_RESPONSE},
w AS (SELECT repo, CAST(date_trunc('month', created_at) AS DATE) AS month_start_date, first_response_at,
             {_secs('created_at', 'first_response_at')} AS s FROM r WHERE repo IS NOT NULL)
SELECT repo, month_start_date, count(*) AS issues, count(first_response_at) AS responded,
       {_round_ratio('CAST(2 * quantile_cont(s, 0.5) AS BIGINT)', '7200')} AS median_response_hours
FROM w GROUP BY 1, 2
"""

STALE_OPEN_ISSUES_SQL = f"""
WITH {_CTES}, a AS (SELECT max(ingestion_timestamp) AS t FROM raw_issues)
SELECT issue_id, issue_url, title, updated_at,
       CAST(floor({_secs('updated_at', 'a.t')} / 86400) AS BIGINT) AS days_since_update
FROM f, a WHERE state = 'open' AND updated_at IS NOT NULL AND {_secs('updated_at', 'a.t')} > 90 * 86400
"""

REOPENED_ISSUES_SQL = f"""
WITH v AS ({_silver.SILVER_ISSUE_VERSIONS_SQL}), s AS ({_silver.SILVER_ISSUES_SQL}),
fc AS (SELECT issue_id, min(ingestion_timestamp) AS first_closed_seen_at FROM v
       WHERE issue_id IS NOT NULL AND state = 'closed' GROUP BY 1),
ro AS (SELECT fc.issue_id, fc.first_closed_seen_at, min(v.ingestion_timestamp) AS reopened_seen_at
       FROM fc JOIN v ON v.issue_id = fc.issue_id AND v.state = 'open' AND v.ingestion_timestamp > fc.first_closed_seen_at
       GROUP BY 1, 2)
SELECT ro.issue_id, ro.first_closed_seen_at, ro.reopened_seen_at, s.state AS current_state
FROM ro LEFT JOIN s ON s.issue_id = ro.issue_id
"""

UNANSWERED_ISSUES_SQL = f"""
WITH {_CTES}
SELECT fi.issue_id, fi.issue_url, fi.title, fi.created_at,
       (SELECT count(*) FROM c WHERE c.issue_id = fi.issue_id AND (c.user_id IS NULL OR c.user_id = fi.user_id))
         AS author_comments
FROM fi WHERE fi.closed_at IS NULL AND NOT fi.is_pull_request
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.issue_id = fi.issue_id AND c.user_id IS NOT NULL
                  AND c.user_id IS DISTINCT FROM fi.user_id)
"""

OVERDUE_REPLIES_SQL = f"""
WITH {_CTES},
d AS (SELECT *, created_at + INTERVAL 168 HOUR AS reply_due_at FROM fi WHERE issue_id IS NOT NULL AND NOT is_pull_request)
SELECT issue_id, issue_url, created_at, reply_due_at
FROM d WHERE reply_due_at <= (SELECT timezone('UTC', max(ingestion_timestamp)) FROM raw_issues) AND (closed_at IS NULL OR closed_at > reply_due_at)
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.issue_id = d.issue_id AND c.user_id IS NOT NULL AND c.user_id IS DISTINCT FROM d.user_id
                  AND c.created_at <= d.reply_due_at)
"""

TIME_TO_CLOSE_CURVE_SQL = f"""
WITH {_CTES},
i AS (SELECT {_repo('issue_url')} AS repo, closed_at,
             greatest(0, floor((epoch_us(coalesce(closed_at, (SELECT max(ingestion_timestamp) FROM raw_issues))) - epoch_us(created_at))
                               / 86400000000)) AS days
      FROM fi WHERE NOT is_pull_request AND created_at IS NOT NULL),
d AS (SELECT repo, days, count(*) AS n, count(closed_at) AS closed FROM i WHERE repo IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, sum(n) OVER (PARTITION BY repo ORDER BY days DESC) AS at_risk FROM d)
SELECT repo, CAST(days AS BIGINT) AS days, CAST(at_risk AS BIGINT) AS at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY repo ORDER BY days) AS open_share
FROM r WHERE closed > 0
"""

BOT_COMMENT_SHARE_SQL = f"""
WITH {_CTES},
t AS (SELECT {_repo('sc.issue_url')} AS repo, coalesce(u.type = 'Bot', false) AS bot
      FROM sc LEFT JOIN u ON u.user_id = sc.user_id)
SELECT repo, count(*) AS comments, count(*) FILTER (WHERE bot) AS bot_comments,
       {_round_ratio('count(*) FILTER (WHERE bot)', 'count(*)')} AS bot_share
FROM t WHERE repo IS NOT NULL GROUP BY 1
"""

ASSOCIATION_MIX_SQL = f"""
WITH {_CTES}
SELECT {_repo('issue_url')} AS repo, author_association, count(*) AS comments, count(DISTINCT user_id) AS commenters
FROM sc WHERE {_repo('issue_url')} IS NOT NULL GROUP BY 1, 2
"""

PULL_REQUEST_SHARE_SQL = f"""
WITH {_CTES}
SELECT {_repo('issue_url')} AS repo, count(*) AS records, count(*) FILTER (WHERE is_pull_request) AS pull_requests,
       count(*) FILTER (WHERE NOT is_pull_request) AS issues,
       count(*) FILTER (WHERE is_pull_request AND state = 'open') AS open_pull_requests
FROM fi WHERE {_repo('issue_url')} IS NOT NULL GROUP BY 1
"""

USER_RENAMES_SQL = f"""
WITH lines AS ({_silver.duck_valid_lines('raw_issues')} UNION ALL {_silver.duck_valid_lines('raw_comments')}),
x AS (SELECT json_extract_string(raw_json, '$.user.id') AS user_id, json_extract_string(raw_json, '$.user.login') AS login,
             min(ingestion_timestamp) AS seen_at FROM lines
      WHERE json_extract_string(raw_json, '$.user.id') IS NOT NULL
        AND json_extract_string(raw_json, '$.user.login') IS NOT NULL GROUP BY 1, 2),
o AS (SELECT user_id, lag(login) OVER (PARTITION BY user_id ORDER BY seen_at, login) AS old_login,
             login AS new_login, seen_at AS changed_seen_at FROM x)
SELECT * FROM o WHERE old_login IS NOT NULL
"""

CONTRIBUTOR_RETENTION_SQL = f"""
WITH {_CTES},
m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM (
        SELECT user_id, created_at FROM f UNION ALL SELECT user_id, created_at FROM c)
      WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
k AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS cohort_users FROM k GROUP BY 1),
a AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS active_users
      FROM m JOIN k USING (user_id) GROUP BY 1, 2)
SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_users, active_users,
       {_round_ratio('active_users', 'cohort_users')} AS retention FROM a JOIN n USING (cohort_month)
"""

MISSING_COMMENTS_REPORT_SQL = f"""
WITH {_CTES},
n AS (SELECT issue_id, count(*) AS landed FROM c WHERE issue_id IS NOT NULL GROUP BY 1)
SELECT f.issue_id, f.issue_url, f.comments AS tracker_comments, coalesce(landed, 0) AS landed_comments,
       f.comments - coalesce(landed, 0) AS missing_comments
FROM f LEFT JOIN n ON n.issue_id = f.issue_id WHERE f.issue_id IS NOT NULL AND f.comments > coalesce(landed, 0)
"""

REPO_SUMMARY_SQL = f"""
WITH {_CTES},
iss AS (SELECT {_repo('issue_url')} AS repo, count(*) AS issues, count(*) FILTER (WHERE is_pull_request) AS pull_requests,
               count(*) FILTER (WHERE closed_at IS NULL) AS open_issues, count(DISTINCT milestone_id) AS milestones_used
        FROM fi WHERE {_repo('issue_url')} IS NOT NULL GROUP BY 1),
lab AS (SELECT {_repo('fi.issue_url')} AS repo, count(DISTINCT b.label_id) AS labels_used
        FROM b JOIN fi ON fi.issue_id = b.issue_id WHERE b.label_id IS NOT NULL AND {_repo('fi.issue_url')} IS NOT NULL
        GROUP BY 1),
com AS (SELECT {_repo('issue_url')} AS repo, count(*) AS comments, count(DISTINCT user_id) AS distinct_commenters
        FROM sc WHERE {_repo('issue_url')} IS NOT NULL GROUP BY 1),
repos AS (SELECT repo FROM iss UNION SELECT repo FROM com)
SELECT repos.repo, coalesce(issues, 0) AS issues, coalesce(pull_requests, 0) AS pull_requests,
       coalesce(open_issues, 0) AS open_issues, coalesce(comments, 0) AS comments,
       coalesce(distinct_commenters, 0) AS distinct_commenters, coalesce(labels_used, 0) AS labels_used,
       coalesce(milestones_used, 0) AS milestones_used
FROM repos LEFT JOIN iss USING (repo) LEFT JOIN com USING (repo) LEFT JOIN lab USING (repo)
"""

ORPHAN_COMMENTS_SQL = f"""
WITH {_CTES}
SELECT c.comment_id, sc.issue_url, c.user_id, c.created_at FROM c JOIN sc ON sc.comment_id = c.comment_id
WHERE c.issue_id IS NULL
"""

LABEL_CO_OCCURRENCE_SQL = f"""
WITH {_CTES},
d AS (SELECT DISTINCT issue_id, label_id FROM b WHERE label_id IS NOT NULL)
SELECT x.label_id AS label_a, y.label_id AS label_b, count(*) AS issues
FROM d x JOIN d y ON x.issue_id = y.issue_id AND CAST(x.label_id AS HUGEINT) < CAST(y.label_id AS HUGEINT)
GROUP BY 1, 2
"""

_RES_MICRO = "(sign(s) * ((abs(s) * 2000000 + 86400) // 172800))"
_MEDIAN_MICRO = "(CAST(2 * quantile_cont(r, 0.5) AS BIGINT))"
_MEDIAN_ROUNDED = f"(sign({_MEDIAN_MICRO}) * ((abs({_MEDIAN_MICRO}) + 1) // 2) / 1e6)"

LABEL_SUMMARY_SQL = f"""
WITH {_CTES},
li AS (SELECT DISTINCT b.label_id, f.issue_id, f.closed_at, {_secs('f.created_at', 'f.closed_at')} AS s
       FROM b JOIN f ON f.issue_id = b.issue_id WHERE b.label_id IS NOT NULL),
agg AS (SELECT label_id, count(*) AS issues, count(*) FILTER (WHERE closed_at IS NULL) AS open_issues FROM li GROUP BY 1),
med AS (SELECT label_id, {_MEDIAN_ROUNDED} AS median_resolution_days
        FROM (SELECT label_id, {_RES_MICRO} AS r FROM li WHERE closed_at IS NOT NULL) GROUP BY 1)
SELECT l.label_id, l.name, coalesce(issues, 0) AS issues, coalesce(open_issues, 0) AS open_issues,
       med.median_resolution_days
FROM l LEFT JOIN agg ON agg.label_id = l.label_id LEFT JOIN med ON med.label_id = l.label_id
"""

MILESTONE_PROGRESS_SQL = f"""
WITH {_CTES}, m AS ({_gold.DIM_MILESTONES_SQL}), a AS (SELECT max(ingestion_timestamp) AS t FROM raw_issues),
p AS (SELECT milestone_id, count(*) AS issues, count(closed_at) AS closed_issues FROM f
      WHERE milestone_id IS NOT NULL GROUP BY 1)
SELECT m.milestone_id, m.title, m.state, m.due_on, coalesce(p.issues, 0) AS issues,
       coalesce(p.issues, 0) - coalesce(p.closed_issues, 0) AS open_issues, coalesce(p.closed_issues, 0) AS closed_issues,
       CASE WHEN coalesce(p.issues, 0) > 0
            THEN (p.closed_issues * 100 * 200 + p.issues) // (2 * p.issues) / 100.0 END AS pct_closed,
       coalesce(m.due_on < a.t AND coalesce(p.issues, 0) - coalesce(p.closed_issues, 0) > 0, false) AS overdue
FROM m CROSS JOIN a LEFT JOIN p ON p.milestone_id = m.milestone_id
"""

MILESTONE_BURNDOWN_DAILY_SQL = f"""
WITH {_CTES},
i AS (SELECT milestone_id, CAST(created_at AS DATE) AS cd, CAST(closed_at AS DATE) AS xd FROM f
      WHERE milestone_id IS NOT NULL),
span AS (SELECT milestone_id, min(cd) AS s, greatest(max(cd), max(xd)) AS e FROM i GROUP BY 1 HAVING min(cd) IS NOT NULL),
days AS (SELECT milestone_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS full_date FROM span)
SELECT d.milestone_id, d.full_date,
       (SELECT count(*) FROM i WHERE i.milestone_id = d.milestone_id AND i.cd <= d.full_date) AS created_to_date,
       (SELECT count(*) FROM i WHERE i.milestone_id = d.milestone_id AND i.xd <= d.full_date) AS closed_to_date,
       (SELECT count(*) FROM i WHERE i.milestone_id = d.milestone_id AND i.cd <= d.full_date)
       - (SELECT count(*) FROM i WHERE i.milestone_id = d.milestone_id AND i.xd <= d.full_date) AS open_issues
FROM days d
"""

SEVERITY_BY_REPO_SQL = f"""
WITH {_CTES}
SELECT {_repo('f.issue_url')} AS repo, g.severity, count(DISTINCT g.issue_id) AS issues
FROM severity_log g JOIN f ON f.issue_id = g.issue_id WHERE {_repo('f.issue_url')} IS NOT NULL GROUP BY 1, 2
"""

SEVERITY_VS_RESOLUTION_SQL = f"""
WITH {_CTES},
g AS (SELECT DISTINCT g.issue_id, g.severity, f.closed_at, {_secs('f.created_at', 'f.closed_at')} AS s
      FROM severity_log g JOIN f ON f.issue_id = g.issue_id),
cnt AS (SELECT severity, count(DISTINCT issue_id) AS graded,
               count(DISTINCT issue_id) FILTER (WHERE closed_at IS NOT NULL) AS closed FROM g GROUP BY 1),
med AS (SELECT severity, {_MEDIAN_ROUNDED} AS median_resolution_days
        FROM (SELECT severity, {_RES_MICRO} AS r FROM g WHERE closed_at IS NOT NULL) GROUP BY 1)
SELECT cnt.severity, graded, closed, median_resolution_days
FROM cnt LEFT JOIN med ON med.severity IS NOT DISTINCT FROM cnt.severity
"""

INVALID_SEVERITY_GRADES_SQL = """
SELECT issue_id, severity, confidence, timezone('UTC', enriched_at) AS enriched_at,
       CASE WHEN bs AND bc THEN 'both' WHEN bs THEN 'severity' ELSE 'confidence' END AS problem
FROM (SELECT *, NOT coalesce(severity IN ('critical', 'high', 'medium', 'low'), false) AS bs,
             NOT coalesce(confidence BETWEEN 0 AND 1, false) AS bc FROM severity_log)
WHERE bs OR bc
"""

BACKLOG_DAILY_BY_REPO_SQL = f"""
WITH {_CTES},
r AS (SELECT *, {_repo('issue_url')} AS repo FROM f WHERE {_repo('issue_url')} IS NOT NULL),
period AS (SELECT repo, min(CAST(created_at AS DATE)) AS s,
                  greatest(max(CAST(created_at AS DATE)), max(CAST(updated_at AS DATE)), max(CAST(closed_at AS DATE))) AS e
           FROM r GROUP BY 1),
days AS (SELECT p.repo, CAST(d AS DATE) AS full_date
         FROM period p, range(DATE '2010-01-01', DATE '2036-01-01', INTERVAL 1 DAY) t(d)
         WHERE CAST(d AS DATE) BETWEEN p.s AND p.e),
cr AS (SELECT repo, created_date_key AS k, count(*) AS n FROM r GROUP BY 1, 2),
cl AS (SELECT repo, closed_date_key AS k, count(*) AS n FROM r WHERE closed_date_key IS NOT NULL GROUP BY 1, 2),
daily AS (SELECT d.repo, CAST(strftime(d.full_date, '%Y%m%d') AS INTEGER) AS date_key, d.full_date,
                 CAST(coalesce(cr.n, 0) AS BIGINT) AS issues_created, CAST(coalesce(cl.n, 0) AS BIGINT) AS issues_closed
          FROM days d
          LEFT JOIN cr ON cr.repo = d.repo AND cr.k = CAST(strftime(d.full_date, '%Y%m%d') AS INTEGER)
          LEFT JOIN cl ON cl.repo = d.repo AND cl.k = CAST(strftime(d.full_date, '%Y%m%d') AS INTEGER))
SELECT repo, date_key, full_date, issues_created, issues_closed, issues_created - issues_closed AS net_change,
       CAST(sum(issues_created) OVER w AS BIGINT) AS cumulative_created,
       CAST(sum(issues_closed) OVER w AS BIGINT) AS cumulative_closed,
       CAST(sum(issues_created) OVER w - sum(issues_closed) OVER w AS BIGINT) AS backlog
FROM daily WINDOW w AS (PARTITION BY repo ORDER BY full_date)
"""


# Label and comment hygiene ----------------------------------------------------------------------


def label_name_variants(labels: DataFrame) -> DataFrame:
    """Label names of one repository that differ only in case or surrounding white space.

    ``labels`` holds the current label records (label_id, name, url).  Labels are
    grouped by repository (from the url) and by the trimmed, lower-cased name;
    groups with more than one distinct exact name are listed with every variant,
    so duplicated labels can be merged.
    """
    labels = labels.select(
        "label_id",
        "name",
        repo_of_url("url").alias("repo"),
        F.lower(F.trim(F.col("name"))).alias("normalized_name"),
    ).where(F.col("name").isNotNull() & F.col("repo").isNotNull())
    w = Window.partitionBy("repo", "normalized_name")
    return (
        labels.withColumn("variants", F.size(F.collect_set("name").over(w)))
        .where(F.col("variants") > 1)
        .select("repo", "normalized_name", "label_id", "name", F.col("variants").cast("bigint"))
    )


def comment_edits(comment_versions: DataFrame) -> DataFrame:
    """Comments whose body changed between loads: versions, first and last load, and edit count.

    ``comment_versions`` holds every valid comment line (comment_id, body, updated_at,
    ingestion_timestamp).  Distinct bodies are counted per comment; a comment with
    more than one is edited.  Versions are reduced per (comment, body) before the
    per-comment aggregation, so re-extracted copies of a long thread cost one row each.
    """
    per_body = (
        comment_versions.where(F.col("comment_id").isNotNull())
        .groupBy("comment_id", F.sha2(F.coalesce(F.col("body"), F.lit("\u0000null")).cast("binary"), 256)
                 .alias("body_digest"))
        .agg(F.min("ingestion_timestamp").alias("seen_at"), F.max("updated_at").alias("updated_at"),
             F.count(F.lit(1)).alias("lines"))
    )
    return (
        per_body.groupBy("comment_id")
        .agg(
            F.count(F.lit(1)).alias("bodies"),
            F.sum("lines").cast("bigint").alias("versions"),
            F.min("seen_at").alias("first_loaded_at"),
            F.max("seen_at").alias("last_edit_seen_at"),
            F.max("updated_at").alias("last_updated_at"),
        )
        .where(F.col("bodies") > 1)
        .select("comment_id", (F.col("bodies") - 1).cast("bigint").alias("edits"), "versions",
                "first_loaded_at", "last_edit_seen_at", "last_updated_at")
    )


LABEL_NAME_VARIANTS_SQL = f"""
WITH l AS (SELECT label_id, name, {_repo("json_extract_string(raw_json, '$.url')")} AS repo,
                  lower(trim(name)) AS normalized_name
           FROM ({_silver.duck_current('raw_labels', _silver.LABEL_FIELDS, has_updated_at=False)})
           WHERE name IS NOT NULL),
g AS (SELECT repo, normalized_name, count(DISTINCT name) AS variants FROM l WHERE repo IS NOT NULL GROUP BY 1, 2)
SELECT l.repo, l.normalized_name, l.label_id, l.name, g.variants FROM l JOIN g USING (repo, normalized_name)
WHERE g.variants > 1
"""

COMMENT_EDITS_SQL = f"""
WITH v AS (SELECT record_id AS comment_id, json_extract_string(raw_json, '$.body') AS body,
                  timezone('UTC', CAST(json_extract_string(raw_json, '$.updated_at') AS TIMESTAMPTZ)) AS updated_at,
                  ingestion_timestamp FROM ({_silver.duck_valid_lines('raw_comments')}) WHERE record_id IS NOT NULL),
b AS (SELECT comment_id, body, min(ingestion_timestamp) AS seen_at, max(updated_at) AS updated_at, count(*) AS lines
      FROM v GROUP BY comment_id, body)
SELECT comment_id, count(*) - 1 AS edits, sum(lines) AS versions, min(seen_at) AS first_loaded_at,
       max(seen_at) AS last_edit_seen_at, max(updated_at) AS last_updated_at
FROM b GROUP BY comment_id HAVING count(*) > 1
"""
