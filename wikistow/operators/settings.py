"""Run settings: effective configuration, namespace lists and setting checks.

A run's settings come from a named config file or from the built-in
defaults.  Defaults apply only without a config file: namespaces ``[0]`` and
a page limit of 100.  With a config file, an unset list means no namespaces
and an unset limit means 0.  A limit of zero or less reads a single listing
batch per namespace and keeps all of it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_NAMESPACES = [0]
DEFAULT_PAGE_LIMIT = 100


def run_settings(runs: DataFrame) -> DataFrame:
    """One row per run with its effective settings.

    Columns: run_id, namespaces, page_limit, one_batch, user_agent, api_url,
    plus the run's started_at and finished_at, which later steps use for run
    order.
    """
    defaults = F.array(*[F.lit(n) for n in DEFAULT_NAMESPACES]).cast("array<int>")
    namespaces = F.coalesce(F.col("namespaces"), F.when(
        F.col("from_config_file"), F.array().cast("array<int>")).otherwise(defaults))
    limit = F.coalesce(F.col("page_limit"), F.when(
        F.col("from_config_file"), F.lit(0)).otherwise(F.lit(DEFAULT_PAGE_LIMIT))).cast("int")
    agent = F.when(F.col("user_agent").isNull() | (F.col("user_agent") == ""), F.lit(None).cast("string")) \
        .otherwise(F.col("user_agent"))
    return runs.select(
        "run_id", namespaces.alias("namespaces"), limit.alias("page_limit"),
        (limit <= 0).alias("one_batch"), agent.alias("user_agent"), "api_url", "started_at", "finished_at")


def namespace_select(settings: DataFrame) -> DataFrame:
    """Expand each run's effective namespace list into ``(run_id, ns_ord, namespace)`` rows.

    The configured order and repeats are kept; an empty list gives no rows.
    """
    return settings.select("run_id", F.posexplode("namespaces").alias("ns_ord", "namespace")) \
        .select("run_id", F.col("ns_ord").cast("int"), F.col("namespace").cast("int"))


ISSUES = ("no_namespaces", "unknown_namespace", "repeated_namespace",
          "one_batch_limit", "no_user_agent", "api_url_whitespace")


def run_settings_check(settings: DataFrame, wiki_namespaces: DataFrame) -> DataFrame:
    """One row per (run_id, issue) a run would silently act on.

    ``wiki_namespaces`` is the site's fixed namespace table (a few rows that do
    not grow with the data), so it is broadcast into the lookup of unknown
    namespace numbers.
    """
    ns = F.col("namespaces")
    checks = [
        ("no_namespaces", F.size(ns) == 0),
        ("repeated_namespace", F.size(F.array_distinct(ns)) < F.size(ns)),
        ("one_batch_limit", F.col("page_limit") <= 0),
        ("no_user_agent", F.col("user_agent").isNull()),
        ("api_url_whitespace", F.col("api_url").rlike(r"^\s|\s$")),
    ]
    issues = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    per_run = settings.select("run_id", F.explode(issues).alias("issue"))
    known = F.broadcast(wiki_namespaces.select("namespace", F.lit(True).alias("known")))
    unknown = (settings.select("run_id", F.explode("namespaces").alias("namespace"))
               .join(known, "namespace", "left")
               .where(F.col("known").isNull())
               .select("run_id", F.lit("unknown_namespace").alias("issue"))
               .distinct())
    return per_run.unionByName(unknown)
