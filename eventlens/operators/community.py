"""Who keeps a project going: returning actors, concentration of pushes, and doubtful stars.

People and repositories are told apart by id, so a renamed login or repository counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.calendar import week_start
from eventlens.operators.activity import STAGED_CTE, is_automated
from eventlens.operators.pull_requests import opened_pull_requests


def actor_retention_weekly(staged: DataFrame) -> DataFrame:
    """Of the actors first seen in a week (``cohort_week``), how many are active in each later
    week. Every week up to the latest one has a row, also those without any of them."""
    weeks = (
        staged.where(F.col("actor_id").isNotNull())
        .select("actor_id", week_start("event_date").alias("week"))
        .distinct()
    )
    first = F.min("week").over(Window.partitionBy("actor_id"))
    active = (
        weeks.select(first.alias("cohort_week"), "week")
        .groupBy("cohort_week", "week")
        .agg(F.count(F.lit(1)).alias("actors"))
    )
    # From here on there are at most as many rows as pairs of weeks.
    cohorts = (
        active.groupBy("cohort_week")
        .agg(F.map_from_entries(F.collect_list(F.struct("week", "actors"))).alias("by_week"))
        .withColumn("last_week", F.max(F.array_max(F.map_keys("by_week"))).over(Window.partitionBy()))
    )
    every_week = F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    counted = cohorts.select(
        "cohort_week",
        F.posexplode(every_week).alias("weeks_since", "week"),
        F.element_at("by_week", F.col("cohort_week")).alias("cohort_size"),
        "by_week",
    )
    active_actors = F.coalesce(F.try_element_at("by_week", F.col("week")), F.lit(0).cast("long"))
    return counted.select(
        "cohort_week",
        F.col("weeks_since").cast("long").alias("weeks_since"),
        "cohort_size",
        active_actors.alias("active_actors"),
        (active_actors / F.col("cohort_size")).alias("retention"),
    )


def repo_bus_factor(staged: DataFrame) -> DataFrame:
    """Per repository: pushes and pushers without automation accounts, the smallest number of
    people who made at least half of the pushes, and the share of the busiest one.

    People with equally many pushes are folded into one row, so a repository's window holds fewer
    rows than twice the square root of its pushes.
    """
    pushes = staged.where(
        (F.col("event_type") == "PushEvent")
        & F.col("repo_id").isNotNull()
        & F.col("actor_id").isNotNull()
        & ~is_automated(F.col("actor_login"))
    )
    levels = (
        pushes.groupBy("repo_id", "actor_id")
        .agg(F.count(F.lit(1)).alias("each"))
        .groupBy("repo_id", "each")
        .agg(F.count(F.lit(1)).alias("people"))
    )
    repo = Window.partitionBy("repo_id")
    busiest_first = repo.orderBy(F.desc("each")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    made = F.col("people") * F.col("each")
    summed = levels.select(
        "*",
        F.sum(made).over(repo).alias("total"),
        (F.sum(made).over(busiest_first) - made).alias("made_before"),
        (F.sum("people").over(busiest_first) - F.col("people")).alias("people_before"),
    )
    # People of this level still needed for half of the pushes, if the busier ones lack it.
    lacking = F.col("total") - 2 * F.col("made_before")
    needed = F.expr("(total - 2 * made_before + 2 * each - 1) div (2 * each)")
    return summed.groupBy("repo_id").agg(
        F.max("total").alias("pushes"),
        F.sum("people").alias("pushers"),
        F.max(
            F.when(lacking > 0, F.col("people_before") + F.least(needed, F.col("people")))
        ).alias("bus_factor"),
        (F.max("each") / F.max("total")).alias("top_share"),
    )


def throwaway_star_share(staged: DataFrame) -> DataFrame:
    """Per starred repository: stars, those by accounts that only ever starred and did so on a
    single day, their share, and the day with most of them (the earliest on a tie)."""
    known = staged.where(F.col("actor_id").isNotNull())
    is_star = F.col("event_type") == "WatchEvent"
    throwaway = (
        known.groupBy(F.col("actor_id").alias("account"))
        .agg(
            F.bool_and(is_star).alias("only_stars"),
            F.min("event_date").alias("day"),
            F.max("event_date").alias("last_day"),
        )
        .where(F.col("only_stars") & (F.col("day") == F.col("last_day")))
        .select("account", "day")
    )
    stars = known.where(is_star & F.col("repo_id").isNotNull()).select("repo_id", "actor_id").distinct()
    daily = (
        stars.join(throwaway, stars.actor_id == throwaway.account, "left")
        .groupBy("repo_id", "day")
        .agg(F.count(F.lit(1)).alias("stars"))
    )
    doubtful = F.col("day").isNotNull()
    most = F.when(doubtful, F.struct("stars", -F.unix_date("day")))
    return (
        daily.groupBy("repo_id")
        .agg(
            F.sum("stars").alias("stars"),
            F.sum(F.when(doubtful, F.col("stars")).otherwise(0)).alias("throwaway_stars"),
            F.max_by("day", most).alias("peak_day"),
        )
        .select(
            "repo_id",
            "stars",
            "throwaway_stars",
            (F.col("throwaway_stars") / F.col("stars")).alias("throwaway_share"),
            "peak_day",
        )
    )


def active_actors(staged: DataFrame, days: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Per date with events: exact distinct logins over the last ``days`` calendar days.

    A login counts from each day it is active until the window has passed or it is active again,
    so it never counts twice. Each day therefore adds one where such a span starts and takes one
    where it ends, and the running sum over the dates gives all windows from one look at history.
    """
    seen = staged.groupBy("actor_login", "event_date").agg(F.lit(True).alias("has_events"))
    next_day = F.lead("event_date").over(Window.partitionBy("actor_login").orderBy("event_date"))
    known = F.col("actor_login").isNotNull().cast("long")

    def change(day: Column, by: dict[int, Column], has_events: Column) -> Column:
        changes = [by.get(n, F.lit(0).cast("long")).alias(f"active_{n}d") for n in days]
        return F.struct(day.alias("event_date"), has_events.alias("has_events"), *changes)

    # A day without a next one ends its span when the window has passed.
    ends = [change(F.least(F.col("next_day"), F.date_add("event_date", n)), {n: -known}, F.lit(False)) for n in days]
    starts = change(F.col("event_date"), dict.fromkeys(days, known), F.lit(True))
    changes = (
        seen.withColumn("next_day", next_day)
        .select(F.explode(F.array(starts, *ends)).alias("change"))
        .select("change.*")
        .groupBy("event_date")
        .agg(F.bool_or("has_events").alias("has_events"), *[F.sum(f"active_{n}d").alias(f"active_{n}d") for n in days])
    )
    # One row per date from here on.
    until = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = [F.sum(f"active_{n}d").over(until).alias(f"active_{n}d") for n in days]
    return changes.select("event_date", "has_events", *running).where("has_events").drop("has_events")


STEPS = ("star", "fork", "pull_request", "merge")


def contributor_paths(staged: DataFrame, pulls: DataFrame) -> DataFrame:
    """In which order accounts first star and fork a repository, open a pull request there and
    have one merged: per order, the accounts (once a repository) and their median time in seconds
    from the first step to the last.

    ``staged`` holds the stars and forks, ``pulls`` the staged pull request events. The first time
    of each step is a minimum, so an account's events are never gathered in one place.
    """
    first = {step: F.lit(None).cast("timestamp").alias(step) for step in STEPS}

    def steps(frame: DataFrame, actor: str, times: dict[str, Column]) -> DataFrame:
        known = frame.where(F.col("repo_id").isNotNull() & F.col(actor).isNotNull())
        columns = [c.alias(step) for step, c in {**first, **times}.items()]
        return known.select("repo_id", F.col(actor).alias("actor_id"), *columns)

    at = lambda kind: F.when(F.col("event_type") == kind, F.col("created_at"))
    marked = staged.where(F.col("event_type").isin("WatchEvent", "ForkEvent"))
    every = steps(marked, "actor_id", {"star": at("WatchEvent"), "fork": at("ForkEvent")}).union(
        steps(opened_pull_requests(pulls), "opener_id", {"pull_request": F.col("opened_at"), "merge": F.col("merged_at")})
    )
    firsts = every.groupBy("repo_id", "actor_id").agg(*[F.min(step).alias(step) for step in STEPS])
    # Equal times keep the order of STEPS.
    taken = F.filter(
        F.array(*[F.struct(F.col(s).alias("at"), F.lit(i).alias("place"), F.lit(s).alias("step")) for i, s in enumerate(STEPS)]),
        lambda x: x["at"].isNotNull(),
    )
    micros = F.unix_micros(F.greatest(*STEPS)) - F.unix_micros(F.least(*STEPS))
    paths = firsts.select(
        F.array_join(F.transform(F.array_sort(taken), lambda x: x["step"]), ">").alias("path"), micros.alias("micros")
    ).checkpoint()
    return exact_medians(paths, "path", "micros").select(
        "path", F.col("rows").alias("pairs"), (F.col("median") / F.lit(1_000_000)).alias("median_seconds")
    )


def exact_medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key``: its ``rows`` and the median of the long column ``value``.

    Finds the range of values that holds the middle from counts, then sorts that range alone, so
    a key with very many different values needs no more memory than one with few.
    """
    value_range = F.shiftright(value, 32)
    ranges = values.groupBy(key, value_range.alias("range")).agg(F.count(F.lit(1)).alias("in_range"))
    up_to = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lower, upper = F.expr("(rows - 1) div 2"), F.expr("rows div 2")
    within = lambda place, count: (place >= F.col("before")) & (place < F.col("before") + F.col(count))
    middle = (
        ranges.select(
            F.col(key).alias("of"),
            F.col("range").alias("of_range"),
            "in_range",
            F.sum("in_range").over(Window.partitionBy(key)).alias("rows"),
            (F.sum("in_range").over(up_to) - F.col("in_range")).alias("before"),
        )
        .where(within(lower, "in_range") | within(upper, "in_range"))
        .drop("in_range")
    )
    near = values.join(middle, (values[key] == middle["of"]) & (value_range == middle["of_range"]))
    counts = near.groupBy(key, "of_range", "before", "rows", value).agg(F.count(F.lit(1)).alias("equal"))
    in_order = Window.partitionBy(key, "of_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumn("before", F.col("before") + F.sum("equal").over(in_order) - F.col("equal"))
    pick = lambda place: F.max(F.when(within(place, "equal"), F.col(value)))
    return placed.groupBy(key, "rows").agg(((pick(lower) + pick(upper)) / 2).alias("median"))


# Reference SQL (DuckDB dialect) over a view named events_raw, used by the tests.
ACTOR_RETENTION_WEEKLY_SQL = STAGED_CTE + """
, weeks AS (
  SELECT DISTINCT actor_id, CAST(date_trunc('week', event_date) AS DATE) AS week
  FROM staged WHERE actor_id IS NOT NULL
), firsts AS (SELECT actor_id, min(week) AS cohort_week FROM weeks GROUP BY actor_id
), sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week
), grid AS (
  SELECT cohort_week, cohort_size, CAST(unnest(generate_series(
           cohort_week, (SELECT max(week) FROM weeks), INTERVAL 7 DAY)) AS DATE) AS week
  FROM sizes
)
SELECT g.cohort_week, CAST((g.week - g.cohort_week) // 7 AS BIGINT) AS weeks_since, g.cohort_size,
       count(w.actor_id) AS active_actors, count(w.actor_id) / g.cohort_size AS retention
FROM grid g
LEFT JOIN (weeks JOIN firsts USING (actor_id)) w
  ON w.cohort_week = g.cohort_week AND w.week = g.week
GROUP BY g.cohort_week, g.week, g.cohort_size
"""

REPO_BUS_FACTOR_SQL = STAGED_CTE + """
, people AS (
  SELECT repo_id, actor_id, count(*) AS n FROM staged
  WHERE event_type = 'PushEvent' AND repo_id IS NOT NULL AND actor_id IS NOT NULL
    AND coalesce(actor_login NOT LIKE '%[bot]', true)
  GROUP BY ALL
), ranked AS (
  SELECT repo_id, n, sum(n) OVER (PARTITION BY repo_id) AS total,
         row_number() OVER (PARTITION BY repo_id ORDER BY n DESC, actor_id) AS place,
         sum(n) OVER (PARTITION BY repo_id ORDER BY n DESC, actor_id ROWS UNBOUNDED PRECEDING) AS made
  FROM people
)
SELECT repo_id, CAST(max(total) AS BIGINT) AS pushes, count(*) AS pushers,
       min(place) FILTER (WHERE 2 * made >= total) AS bus_factor, max(n) / max(total) AS top_share
FROM ranked GROUP BY repo_id
"""

THROWAWAY_STAR_SHARE_SQL = STAGED_CTE + """
, accounts AS (
  SELECT actor_id, min(event_date) AS day FROM staged WHERE actor_id IS NOT NULL
  GROUP BY actor_id
  HAVING bool_and(event_type = 'WatchEvent') AND min(event_date) = max(event_date)
), stars AS (
  SELECT DISTINCT repo_id, actor_id FROM staged
  WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL AND actor_id IS NOT NULL
), daily AS (
  SELECT repo_id, day, count(*) AS n FROM stars JOIN accounts USING (actor_id) GROUP BY ALL
), peaks AS (
  SELECT repo_id, first(day ORDER BY n DESC, day) AS peak_day FROM daily GROUP BY repo_id
)
SELECT s.repo_id, count(*) AS stars, count(a.actor_id) AS throwaway_stars,
       count(a.actor_id) / count(*) AS throwaway_share, any_value(p.peak_day) AS peak_day
FROM stars s LEFT JOIN accounts a USING (actor_id) LEFT JOIN peaks p ON p.repo_id = s.repo_id
GROUP BY s.repo_id
"""

ACTIVE_ACTORS_SQL = STAGED_CTE + """
, seen AS (SELECT DISTINCT actor_login, event_date FROM staged)
SELECT d.event_date,
       count(DISTINCT s.actor_login) FILTER (WHERE s.event_date = d.event_date) AS active_1d,
       count(DISTINCT s.actor_login) FILTER (WHERE s.event_date > d.event_date - 7) AS active_7d,
       count(DISTINCT s.actor_login) AS active_28d
FROM (SELECT DISTINCT event_date FROM staged) d
JOIN seen s ON s.event_date BETWEEN d.event_date - 27 AND d.event_date
GROUP BY d.event_date
"""

# Over views named events_raw and pull_events.
CONTRIBUTOR_PATHS_SQL = STAGED_CTE + """
, parsed AS (
  SELECT repo.id AS repo_id, actor.id AS actor_id, created_at,
         CASE WHEN json_valid(payload) THEN payload END AS p
  FROM pull_events
  WHERE id IS NOT NULL AND type = 'PullRequestEvent' AND created_at IS NOT NULL
    AND repo.id IS NOT NULL
), steps AS (
  SELECT repo_id, actor_id, created_at, json_extract(p, '$.number') AS number,
         json_extract_string(p, '$.action') AS action,
         coalesce(json_extract_string(p, '$.pull_request.merged') = 'true', false) AS merged
  FROM parsed WHERE json_type(p, '$.number') IN ('UBIGINT', 'BIGINT')
), opened AS (
  SELECT repo_id, number, created_at AS opened_at, min(actor_id) AS actor_id
  FROM steps WHERE action = 'opened' GROUP BY repo_id, number, created_at
  QUALIFY row_number() OVER (PARTITION BY repo_id, number ORDER BY created_at) = 1
), pulls AS (
  SELECT repo_id, actor_id, opened_at,
         (SELECT min(s.created_at) FROM steps s
          WHERE s.repo_id = o.repo_id AND s.number = o.number AND s.action = 'closed' AND s.merged
            AND s.created_at >= o.opened_at) AS merged_at
  FROM opened o
), taken AS (
  SELECT repo_id, actor_id, created_at AS "at", 0 AS place, 'star' AS step FROM staged WHERE event_type = 'WatchEvent'
  UNION ALL SELECT repo_id, actor_id, created_at, 1, 'fork' FROM staged WHERE event_type = 'ForkEvent'
  UNION ALL SELECT repo_id, actor_id, opened_at, 2, 'pull_request' FROM pulls
  UNION ALL SELECT repo_id, actor_id, merged_at, 3, 'merge' FROM pulls WHERE merged_at IS NOT NULL
), firsts AS (
  SELECT repo_id, actor_id, place, step, min("at") AS "at" FROM taken
  WHERE repo_id IS NOT NULL AND actor_id IS NOT NULL GROUP BY ALL
), paths AS (
  SELECT string_agg(step, '>' ORDER BY "at", place) AS path,
         (epoch_us(max("at")) - epoch_us(min("at"))) / 1e6 AS seconds
  FROM firsts GROUP BY repo_id, actor_id
)
SELECT path, count(*) AS pairs, median(seconds) AS median_seconds FROM paths GROUP BY path
"""
