"""Audits of the archive and its write history.

These answer questions the archive job itself never asks: which pages moved,
which writes went backwards or blanked a page, which rows are stale, whether
stored text matches its recorded hash.  All are joins and aggregates on page
id, slot or title keys; where one side can hold many rows for one key (a
title listed by every run), that side is first aggregated or the join is
left to adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikistow import schemas
from wikistow.functions import stamps

SLOT = list(schemas.SLOT)


def archive_changes(history: DataFrame) -> DataFrame:
    """Classify each run's writes as inserted, revised or only re-stamped."""
    change = (F.when(~F.col("old_stored"), F.lit("inserted"))
              .when(~F.col("old_rev_id").eqNullSafe(F.col("rev_id")), F.lit("revised"))
              .otherwise(F.lit("restamped")))
    return history.select("run_id", "page_id", change.alias("change"),
                          "old_rev_id", F.col("rev_id").alias("new_rev_id"))


def revision_regressions(history: DataFrame) -> DataFrame:
    """Writes that replaced a stored revision with a lower revision id."""
    return history.where(F.col("old_rev_id").isNotNull() & (F.col("old_rev_id") > F.col("rev_id"))).select(
        "run_id", "page_id", "old_rev_id", F.col("rev_id").alias("new_rev_id"))


def blanked_pages(history: DataFrame, archive: DataFrame) -> DataFrame:
    """Writes that replaced stored non-empty text with empty text."""
    blanked = history.where((F.col("text") == "") & F.coalesce(F.col("old_text_nonempty"), F.lit(False)))
    final = archive.select("page_id", (F.col("text") == "").alias("still_blank"))
    return blanked.join(final, ["page_id"], "left").select(
        "run_id", "page_id", F.col("old_text_bytes").alias("old_bytes"), "still_blank")


def archive_diff(base: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare the prior archive with the archive after all runs, page by page."""
    old = base.select("page_id", *[F.col(c).alias(f"o_{c}") for c in schemas.ARCHIVE_VALUES],
                      F.lit(True).alias("_in_old"))
    new = archive.select("page_id", *[F.col(c).alias(f"n_{c}") for c in schemas.ARCHIVE_VALUES])
    both = new.join(old, "page_id", "full")
    same = F.lit(True)
    for c in ("namespace", "title", "text", "rev_id"):
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    status = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(~same, F.lit("changed"))
              .when(~F.col("o_retrieved_at").eqNullSafe(F.col("n_retrieved_at")), F.lit("refetched"))
              .otherwise(F.lit("untouched")))
    return both.select("page_id", status.alias("status"),
                       F.col("o_rev_id").alias("old_rev_id"), F.col("n_rev_id").alias("new_rev_id"))


def content_integrity(archive: DataFrame) -> DataFrame:
    """Rows whose text disagrees with the recorded SHA-1 or size."""
    sha1_ok = F.when(F.col("rev_sha1").isNull() | (F.col("rev_sha1") == ""), F.lit(None).cast("boolean")) \
        .otherwise(F.sha1(F.col("text")) == F.col("rev_sha1"))
    size_ok = F.when(F.col("rev_size").isNull(), F.lit(None).cast("boolean")) \
        .otherwise(F.octet_length("text").cast("long") == F.col("rev_size"))
    checked = archive.select("page_id", sha1_ok.alias("sha1_ok"), size_ok.alias("size_ok"))
    return checked.where(~F.coalesce("sha1_ok", F.lit(True)) | ~F.coalesce("size_ok", F.lit(True)))


def stale_pages(archive: DataFrame, rows: DataFrame, limited: DataFrame) -> DataFrame:
    """Archive rows no run refreshed, and whether any run still listed the page."""
    written = rows.select("page_id").distinct()
    listed = limited.select(F.col("listed_page_id").alias("page_id")).distinct() \
        .withColumn("listed", F.lit(True))
    return (archive.join(written, "page_id", "left_anti").join(listed, "page_id", "left")
            .select("page_id", "namespace", "title", "retrieved_at",
                    F.coalesce("listed", F.lit(False)).alias("listed")))


def title_collisions(archive: DataFrame) -> DataFrame:
    """Titles held by more than one page id (recreated or moved pages)."""
    grouped = archive.groupBy("namespace", "title").agg(
        F.array_sort(F.collect_set("page_id")).alias("page_ids"))
    return grouped.withColumn("n", F.size("page_ids").cast("int")).where(F.col("n") >= 2)


def persistent_rejects(rejects: DataFrame, rows: DataFrame) -> DataFrame:
    """Pages every fetch of which failed, so no run ever stored them."""
    order = F.struct("started_at", "run_id", "ns_ord", "batch_no", "pos")
    per_page = rejects.groupBy("listed_page_id").agg(
        F.count("*").alias("attempts"),
        F.array_sort(F.collect_set("reason")).alias("reasons"),
        F.max_by("listed_title", order).alias("last_title"))
    stored = rows.select(F.col("page_id").alias("listed_page_id")).distinct()
    return per_page.join(stored, "listed_page_id", "left_anti")


def page_moves(rows: DataFrame) -> DataFrame:
    """Fetched pages whose response disagrees with the listing in id, title or namespace."""
    moved = ((~F.col("page_id").eqNullSafe(F.col("listed_page_id")))
             | (~F.col("title").eqNullSafe(F.col("listed_title")))
             | (~F.col("page_ns").eqNullSafe(F.col("namespace"))))
    return rows.where(moved).select(*SLOT, "listed_page_id", "listed_title", "namespace",
                                    "page_id", "title", "page_ns")


def page_revision_history(rows: DataFrame) -> DataFrame:
    """Every revision of every page any run observed, with first and last fetch times."""
    latest = F.max_by(F.struct("rev_timestamp", "rev_sha1"), F.struct("fetched_at", "response_id"))
    return rows.groupBy("page_id", "rev_id").agg(
        F.count("*").alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        latest.alias("_latest")).select(
        "page_id", "rev_id", "fetches", "first_fetched_at", "last_fetched_at",
        "_latest.rev_timestamp", "_latest.rev_sha1")


def listed_in_archive(limited: DataFrame, base: DataFrame) -> DataFrame:
    """Match kept listing entries against the prior archive by namespace and exact title."""
    archived = base.select("namespace", F.col("title").alias("listed_title"), "page_id", "rev_id")
    # A title listed by every run (a sandbox page) is a hot key on the listing side.
    matched = limited.join(archived, ["namespace", "listed_title"], "left")
    return matched.select(*SLOT, "listed_page_id", "page_id", "rev_id",
                          F.when(F.col("page_id").isNotNull(),
                                 F.col("page_id") == F.col("listed_page_id")).alias("same_id"))


def resume_stopped_runs(limited: DataFrame, settings: DataFrame, responses: DataFrame) -> DataFrame:
    """Kept entries of stopped runs that were never fetched, for a restart to fetch."""
    stopped = settings.where(F.col("finished_at").isNull()).select("run_id")
    fetched = responses.select(*SLOT).distinct()
    return (limited.join(stopped, ["run_id"], "left_semi").join(fetched, SLOT, "left_anti")
            .select("run_id", "ns_ord", "namespace", "batch_no", "pos", "listed_page_id", "listed_title"))


def constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that break the archive's key or NOT NULL rules, per checked table.

    One row per (source, page_id, rule): ``null_key``, ``duplicate_key`` (one
    row per repeated id), ``null_namespace``, ``null_title``, ``null_text`` and
    ``null_retrieved_at``.  Empty strings and zeros are not violations.
    """
    found = []
    for source, df in tables.items():
        nulls = F.filter(F.array(
            F.when(F.col("page_id").isNull(), F.lit("null_key")),
            *[F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in schemas.ARCHIVE_NOT_NULL[1:]]),
            lambda x: x.isNotNull())
        found.append(df.select(F.lit(source).alias("source"), "page_id", F.explode(nulls).alias("rule")))
        found.append(df.where(F.col("page_id").isNotNull()).groupBy("page_id").count()
                     .where("count > 1").select(F.lit(source).alias("source"), "page_id",
                                                F.lit("duplicate_key").alias("rule")))
    out = found[0]
    for extra in found[1:]:
        out = out.unionByName(extra)
    return out.distinct()


def late_responses(stamped: DataFrame, runs: DataFrame) -> DataFrame:
    """Responses that landed after responses of a later run: ``source, response_id, run_id, landed_after_run_id``.

    ``stamped`` has one row per distinct landed response with ``source``,
    ``response_id``, ``run_id``, ``seq`` (run position) and ``max_seq_before`` (the greatest
    run position among responses of the same table that landed earlier).
    ``landed_after_run_id`` names that run.  ``runs`` has ``run_id, seq``.
    """
    late = stamped.where(F.col("max_seq_before") > F.col("seq"))
    after = runs.select(F.col("seq").alias("max_seq_before"), F.col("run_id").alias("landed_after_run_id"))
    return late.join(after, "max_seq_before").select("source", "response_id", "run_id", "landed_after_run_id")


def archive_freshness(archive: DataFrame, now: F.Column) -> DataFrame:
    """Pages per namespace by age of their last retrieval."""
    parsed = stamps.parse_retrieved_at(F.col("retrieved_at"))
    age = (F.unix_micros(now) - F.unix_micros(parsed))
    day = 86_400 * 1_000_000
    bucket = (F.when(parsed.isNull(), F.lit("unknown"))
              .when(age < day, F.lit("<1d")).when(age < 7 * day, F.lit("1-7d"))
              .when(age < 30 * day, F.lit("7-30d")).when(age < 90 * day, F.lit("30-90d"))
              .otherwise(F.lit(">=90d")))
    return archive.groupBy("namespace", bucket.alias("bucket")).agg(F.count("*").alias("pages"))


def namespace_inventory(archive: DataFrame, wiki_namespaces: DataFrame) -> DataFrame:
    """Pages, text volume, empty pages and newest revision time per namespace."""
    per_ns = archive.groupBy("namespace").agg(
        F.count("*").alias("pages"),
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).cast("long").alias("text_bytes"),
        F.count(F.when(F.col("text") == "", True)).alias("empty_pages"),
        F.max(F.when(F.col("rev_timestamp") != "", F.col("rev_timestamp"))).alias("newest_rev_timestamp"))
    prefixes = F.broadcast(wiki_namespaces.select("namespace", "prefix"))
    return per_ns.join(prefixes, "namespace", "left").select(
        "namespace", "prefix", "pages", "text_bytes", "empty_pages", "newest_rev_timestamp")


def _dyadic_blocks(start: str, end: str, levels: int) -> F.Column:
    # The canonical cover of the integer interval [start, end] by aligned
    # blocks of 2**level units: at each level at most the leftmost and the
    # rightmost fully covered block whose sibling is not covered.
    lo = f"shiftright({start} + shiftleft(1L, l) - 1, l)"
    hi = f"shiftright({end} + 1, l) - 1"
    return F.expr(f"""filter(array_distinct(flatten(transform(sequence(0, {levels}), l -> array(
        named_struct('level', l, 'k', {lo}, 'lo', {lo}, 'hi', {hi}),
        named_struct('level', l, 'k', {hi}, 'lo', {lo}, 'hi', {hi}))))),
        b -> b.lo <= b.hi AND b.k >= b.lo AND b.k <= b.hi
             AND (CASE WHEN b.k % 2 = 0 THEN b.k + 1 > b.hi ELSE b.k - 1 < b.lo END))""")


def active_periods(settings: DataFrame, listing: DataFrame, revisions: DataFrame) -> DataFrame:
    """Each run's active period in microseconds: ``run_id, started_at, t0, t1`` (inclusive).

    A finished run is active from its start to its finish; a stopped run until
    its last landed response, or only at its start when none landed.
    """
    landed = listing.select("run_id", F.col("received_at").alias("t")).unionByName(
        revisions.select("run_id", F.col("fetched_at").alias("t"))).groupBy("run_id").agg(F.max("t").alias("_last"))
    runs = settings.select("run_id", "started_at", "finished_at").join(landed, "run_id", "left")
    end = F.coalesce(F.col("finished_at"), F.col("_last"), F.col("started_at"))
    return runs.select("run_id", "started_at", F.unix_micros("started_at").alias("t0"),
                       F.greatest(F.unix_micros(end), F.unix_micros("started_at")).alias("t1"))


def overlapping_runs(periods: DataFrame, levels: int) -> DataFrame:
    """Pairs of runs whose active periods share an instant.

    An interval-stabbing join without a cross product: each period is cut into
    its canonical aligned blocks (at most two per level) and each run's start
    is tagged with the block holding it at every level; an equi-join on
    ``(level, block)`` finds exactly the periods containing each start.  A pair
    overlaps when the later-starting run starts inside the earlier one, so
    every overlapping pair is found once.  ``levels`` must be at least the bit
    length of the longest period.
    """
    blocks = periods.select("run_id", "started_at", F.explode(_dyadic_blocks("t0", "t1", levels)).alias("b")) \
        .select(F.col("run_id").alias("first_run_id"), F.col("started_at").alias("_a_start"),
                F.col("b.level").alias("level"), F.col("b.k").alias("k"))
    points = periods.select("run_id", "started_at", "t0", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")) \
        .select(F.col("run_id").alias("second_run_id"), F.col("started_at").alias("_b_start"), "level",
                F.shiftrightunsigned("t0", 0).alias("_t0"))
    points = points.withColumn("k", F.expr("shiftright(_t0, level)")).drop("_t0")
    # Starts of many runs share a high-level block, so the points side can be
    # heavy on one key while few periods have a block there.
    pairs = points.join(blocks, ["level", "k"])
    earlier = F.struct(F.col("_a_start"), F.col("first_run_id")) < F.struct(F.col("_b_start"), F.col("second_run_id"))
    return pairs.where(earlier).select("first_run_id", "second_run_id")
