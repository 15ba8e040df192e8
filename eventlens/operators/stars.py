"""What stars tell: related repositories, repositories' influence, accounts that star in lockstep.

A star is a distinct (account, repository) pair of ids, so renames and repeated events change
nothing. The session needs a checkpoint folder for these operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.components import component_roots

DAMPING = 0.85


def _linked(staged: DataFrame, event_type: str) -> DataFrame:
    """Distinct (actor_id, repo_id) pairs with an event of the given type."""
    of_type = (F.col("event_type") == event_type) & F.col("actor_id").isNotNull() & F.col("repo_id").isNotNull()
    return staged.where(of_type).select("actor_id", "repo_id").distinct()


def _set_hash(member: str) -> list[Column]:
    """Two columns that agree for equal sets of ``member`` and, but for a chance of 2^-128, only
    for these. Unlike a collected set they stay small."""
    return [F.bit_xor(F.xxhash64(F.lit(i), member)).alias(f"set_{i}") for i in range(2)]


def _similarity(shared: Column, one: str, other: str) -> Column:
    return shared / (F.col(one) + F.col(other) - shared)


def _floor(pairs: DataFrame, k: int) -> DataFrame:
    """For each repository with ``k`` known partners or more, a similarity (``least``) that its
    k-th best partner has at least."""
    both = pairs.select("a", "b", "shared", "size_a", "size_b").union(
        pairs.select("b", "a", "shared", "size_b", "size_a")
    )
    scored = both.select("a", _similarity(F.col("shared"), "size_a", "size_b").alias("least"))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("least")))
    best = scored.withColumn("place", place).where(F.col("place") <= k)
    return best.where(F.col("place") == k).select(F.col("a").alias("repo_id"), "least")


def _shared_busy(pairs: DataFrame, busy: DataFrame) -> DataFrame:
    """How many busy accounts starred both repositories of each pair (a, b), as ``by_busy``."""
    fewer_first = F.when(F.col("busy_a") <= F.col("busy_b"), F.array("a", "b")).otherwise(F.array("b", "a"))
    sides = pairs.select("a", "b", fewer_first.alias("sides"))
    first = busy.select(F.col("repo_id").alias("first"), "actor_id")
    second = busy.select(F.col("repo_id").alias("second"), F.col("actor_id").alias("also"))
    met = sides.join(first, F.col("first") == sides.sides[0])
    met = met.join(second, (F.col("second") == F.col("sides")[1]) & (F.col("also") == F.col("actor_id")))
    return met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("by_busy"))


def _pairs_by_busy_accounts(busy: DataFrame, repos: DataFrame, floors: DataFrame, k: int) -> DataFrame:
    """Pairs (a, b) that may be among the ``k`` best of ``a`` though only busy accounts share them.

    Partners that share a single account are known from the account's smallest repositories, so
    two or more must be shared here, and as many as the floor asks. Such a pair also meets in the
    accounts that come first when each repository's are sorted from the least busy on, without the
    last one: the busiest account of all never pairs its repositories. Repositories with equally
    many stars and the same busy accounts are alike here, and one stands for all of them.
    """
    busy = busy.select("actor_id", "repo_id", "stars")
    alike = ["size", "busy", "set_0", "set_1"]
    kinds = (
        busy.groupBy("repo_id")
        .agg(*_set_hash("actor_id"))
        .join(repos, "repo_id")
        .join(floors, "repo_id", "left")
        .withColumn("least", F.coalesce("least", F.lit(0.0)))
        .where("busy >= 2")
        .checkpoint()
    )
    by_id = Window.partitionBy(*alike).orderBy("repo_id")
    members = kinds.select(
        "repo_id",
        F.min("repo_id").over(Window.partitionBy(*alike)).alias("kind"),
        F.min("least").over(Window.partitionBy(*alike)).alias("kind_least"),
        F.row_number().over(by_id).alias("nth"),
        "size",
        "busy",
    ).checkpoint()
    stand_ins = members.where("nth = 1").select("kind", "size", "busy", F.col("kind_least").alias("least"))
    own = busy.join(stand_ins, busy.repo_id == stand_ins.kind).select("kind", "actor_id", "stars", "size", "busy", "least")
    in_order = Window.partitionBy("kind").orderBy("stars", "actor_id")
    ordered = own.withColumn("place", F.row_number().over(in_order)).checkpoint()
    # Rounded down a little, so that a floor that is met exactly is never missed.
    needed = F.greatest(F.lit(2), F.ceil(F.col("least") * F.col("size") - 1e-6))
    left = ordered.where(F.col("place") <= F.col("busy") - needed + 1).select(
        "actor_id", *[F.col(c).alias(f"{c}_a") for c in ("kind", "size", "busy", "least")]
    )
    right = ordered.where(F.col("place") <= F.col("busy") - 1).select(
        "actor_id", *[F.col(c).alias(f"{c}_b") for c in ("kind", "size", "busy")]
    )
    most = F.least("busy_a", "busy_b")
    met = (
        left.join(right, "actor_id")
        .where(_similarity(most, "size_a", "size_b") >= F.col("least_a") - 1e-9)
        .select(F.col("kind_a").alias("a"), F.col("kind_b").alias("b"), "size_a", "size_b", "busy_a", "busy_b")
        .distinct()
        .checkpoint()
    )
    shared = _shared_busy(met, busy)
    few = members.where(F.col("nth") <= k + 1).select(F.col("kind").alias("b"), F.col("repo_id").alias("member"))
    best = Window.partitionBy("a").orderBy(F.desc("similarity"), F.desc("by_busy"), "member")
    chosen = (
        met.join(shared, ["a", "b"])
        .select("a", "b", "by_busy", _similarity(F.col("by_busy"), "size_a", "size_b").alias("similarity"))
        .join(few, "b")
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= k + 1)
        .select("a", "member")
    )
    return members.join(chosen, members.kind == chosen.a).select("repo_id", "member")


def related_repos(staged: DataFrame, k: int = 5, busy_stars: int = 1000) -> DataFrame:
    """For each starred repository, the ``k`` others with the most similar sets of stargazers.

    Similarity is the number of accounts that starred both over that of those who starred either;
    ties go to more shared accounts, then to the smaller id. The result is exact.

    Accounts with at most ``busy_stars`` stars pair all repositories they starred. Busier ones
    would give too many pairs. They first give each of their repositories the smallest few others,
    which sets a floor under its k-th best similarity. Only pairs that can reach that floor are
    looked for among the busy accounts' stars, and only these pairs are counted there.
    """
    stars = _linked(staged, "WatchEvent").checkpoint()
    degrees = stars.groupBy("actor_id").agg(F.count(F.lit(1)).alias("stars"))
    counted = stars.join(degrees, "actor_id")
    is_busy = F.col("stars") > busy_stars
    repos = (
        counted.groupBy("repo_id")
        .agg(F.count(F.lit(1)).alias("size"), F.count_if(is_busy).alias("busy"))
        .checkpoint()
    )
    sized = counted.join(repos, "repo_id").checkpoint()
    side = lambda frame, x: frame.select(
        "actor_id", F.col("repo_id").alias(x), F.col("size").alias(f"size_{x}"), F.col("busy").alias(f"busy_{x}")
    )
    pair = ["a", "b", "size_a", "size_b", "busy_a", "busy_b"]
    usual, busy = sized.where(~is_busy), sized.where(is_busy)
    pairs = (
        side(usual, "a").join(side(usual, "b"), "actor_id").where("a < b").groupBy(*pair).agg(F.count(F.lit(1)).alias("shared"))
    )
    if not busy.isEmpty():
        pairs = _with_busy_accounts(pairs.checkpoint(), busy, repos, side, pair, k)
    both = pairs.select("a", "b", "shared", "size_a", "size_b").union(
        pairs.select("b", "a", "shared", "size_b", "size_a")
    )
    best = Window.partitionBy("a").orderBy(F.desc("similarity"), F.desc("shared"), "b")
    return (
        both.withColumn("similarity", _similarity(F.col("shared"), "size_a", "size_b"))
        .withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= k)
        .select(
            F.col("a").alias("repo_id"),
            F.col("position").cast("long").alias("position"),
            F.col("b").alias("related_repo_id"),
            F.col("shared").alias("shared_actors"),
            "similarity",
        )
    )


def _with_busy_accounts(pairs: DataFrame, busy: DataFrame, repos: DataFrame, side, pair: list[str], k: int) -> DataFrame:
    """``pairs``, which count the other accounts only, with the busy accounts' share, and with the
    pairs that only these share. Pairs that can't be among the ``k`` best of either are left out."""
    smallest = Window.partitionBy("actor_id").orderBy("size", "repo_id")
    few = busy.withColumn("nth", F.row_number().over(smallest)).where(F.col("nth") <= k + 1)
    met = side(busy, "a").join(side(few, "b"), "actor_id").where("a <> b")
    swap = F.col("a") > F.col("b")
    in_order = [F.when(swap, F.col(other)).otherwise(F.col(one)).alias(one) for one, other in zip(pair, ["b", "a", "size_b", "size_a", "busy_b", "busy_a"])]
    seeds = met.select("actor_id", *in_order).distinct().groupBy(*pair).agg(F.count(F.lit(1)).alias("shared"))
    known = pairs.union(seeds).groupBy(*pair).agg(F.sum("shared").alias("shared")).checkpoint()
    floors = _floor(known, k).checkpoint()

    found = _pairs_by_busy_accounts(busy, repos, floors, k)
    found = found.where("repo_id <> member").select(F.least("repo_id", "member").alias("a"), F.greatest("repo_id", "member").alias("b"))
    for x in "ab":
        found = found.join(repos.select(F.col("repo_id").alias(x), F.col("size").alias(f"size_{x}"), F.col("busy").alias(f"busy_{x}")), x)
    none = F.lit(0).cast("long").alias("shared")
    candidates = (
        pairs.union(seeds.select(*pair, none)).union(found.select(*pair, none)).groupBy(*pair).agg(F.sum("shared").alias("shared"))
    )
    for x in "ab":
        candidates = candidates.join(floors.select(F.col("repo_id").alias(x), F.col("least").alias(f"least_{x}")), x, "left")
    most = F.col("shared") + F.least("busy_a", "busy_b")
    floor = F.least(F.coalesce("least_a", F.lit(0.0)), F.coalesce("least_b", F.lit(0.0)))
    hopeful = candidates.where(_similarity(most, "size_a", "size_b") >= floor - 1e-9).select(*pair, "shared").checkpoint()
    by_busy = _shared_busy(hopeful.where("busy_a > 0 and busy_b > 0"), busy)
    return (
        hopeful.join(by_busy, ["a", "b"], "left")
        .withColumn("shared", F.col("shared") + F.coalesce("by_busy", F.lit(0)))
        .where("shared > 0")
        .select(*pair, "shared")
    )


def repo_influence(staged: DataFrame, precision: float = 1e-5) -> DataFrame:
    """PageRank of repositories: influence passes from a repository to those who pushed to it, and
    from an account to the repositories it starred.

    Nodes without outgoing links give their influence to all nodes alike. That only scales the
    result, so what flows along the links is added up from one unit a node and scaled to a sum of
    one at the end. Each round passes on what a node received in the round before; amounts below
    ``precision`` of what a node has are dropped, which ends the rounds.
    """
    pushed, starred = _linked(staged, "PushEvent"), _linked(staged, "WatchEvent")
    node = lambda column, kind: F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))
    links = (
        pushed.select(node("repo_id", "repo").alias("source"), node("actor_id", "actor").alias("target"))
        .union(starred.select(node("actor_id", "actor").alias("source"), node("repo_id", "repo").alias("target")))
        .checkpoint()
    )
    outgoing = links.groupBy("source").agg((DAMPING / F.count(F.lit(1))).alias("share"))
    links = links.join(outgoing, "source").checkpoint()
    nodes = links.select(F.explode(F.array("source", "target")).alias("node")).distinct()
    held = nodes.select("node", F.lit(1.0).alias("amount"), F.lit(1.0).alias("passed")).checkpoint()
    while True:
        moving = held.where(F.col("passed") > precision * F.col("amount"))
        received = links.join(moving, links.source == moving.node).select(
            "target", (F.col("passed") * F.col("share")).alias("amount")
        )
        held = (
            held.select("node", "amount", F.lit(0.0).alias("passed"))
            .union(received.select("target", "amount", "amount"))
            .groupBy("node")
            .agg(F.sum("amount").alias("amount"), F.sum("passed").alias("passed"))
            .checkpoint()
        )
        if held.where(F.col("passed") > precision * F.col("amount")).isEmpty():
            break
    total = held.agg(F.sum("amount")).first()[0]
    stars = starred.groupBy(F.col("repo_id").alias("starred_id")).agg(F.count(F.lit(1)).alias("stars"))
    ranked = held.where("node.kind = 'repo'").select(
        F.col("node.id").alias("repo_id"), (F.col("amount") / F.lit(total)).alias("influence")
    )
    return ranked.join(stars, ranked.repo_id == stars.starred_id, "left").select(
        "repo_id", F.coalesce("stars", F.lit(0).cast("long")).alias("stars"), "influence"
    )


def lockstep_groups(
    staged: DataFrame, min_stars: int = 3, min_similarity: float = 0.5, bands: int = 24, neighbours: int = 3
) -> DataFrame:
    """Accounts that star nearly the same repositories as another, in groups.

    Of accounts with ``min_stars`` or more, two are partners when the repositories starred by both
    are at least ``min_similarity`` of those starred by either. Groups are chains of partners,
    named by their smallest account.

    Partners are looked for among accounts that agree in two of their sets' smallest hashes, for
    any of ``bands`` pairs of hashes: at a similarity of one half, one pair of partners in a
    thousand agrees in none. Accounts that agree are sorted by further hashes and compared with
    the next ``neighbours``, so a crowd costs no more than its size. Every link is checked
    exactly. Accounts with equal sets are linked to one of them, which alone is compared.
    """
    stars = _linked(staged, "WatchEvent").checkpoint()
    hashes = [F.min(F.xxhash64(F.lit(i), "repo_id")).alias(f"low_{i}") for i in range(2, 2 * bands + 2)]
    accounts = (
        stars.groupBy("actor_id")
        .agg(F.count(F.lit(1)).alias("stars"), *_set_hash("repo_id"), *hashes)
        .where(F.col("stars") >= min_stars)
    )
    alike = Window.partitionBy("stars", "set_0", "set_1")
    accounts = accounts.withColumn("first", F.min("actor_id").over(alike)).checkpoint()
    low = [F.col(f"low_{i}") for i in range(2, 2 * bands + 2)]
    keys = [
        F.struct(F.lit(i).alias("band"), low[i], low[i + 1], F.array(*(low[i + 2 :] + low[:i])[:6]).alias("further"))
        for i in range(0, 2 * bands, 2)
    ]
    keys = [k.cast("struct<band:int,one:bigint,two:bigint,further:array<bigint>>") for k in keys]
    agreeing = (
        accounts.where("actor_id = first")
        .select(F.col("actor_id").alias("a"), F.col("stars").alias("stars_a"), F.explode(F.array(*keys)).alias("key"))
        .select("a", "stars_a", "key.*")
    )
    crowd = Window.partitionBy("band", "one", "two").orderBy("further", "a")
    following = F.array(*[F.lead(F.struct("a", "stars_a"), n).over(crowd) for n in range(1, neighbours + 1)])
    met = (
        agreeing.select("a", "stars_a", following.alias("following"))
        .select("a", "stars_a", F.explode("following").alias("next"))
        .where("next is not null")
        .select("a", "stars_a", F.col("next.a").alias("b"), F.col("next.stars_a").alias("stars_b"))
    )
    # The account with fewer stars comes first, whose stars are then looked up in the other's.
    fewer = F.struct("stars_a", "a") <= F.struct(F.col("stars_b").alias("stars_a"), F.col("b").alias("a"))
    columns = ["a", "stars_a", "b", "stars_b"]
    swapped = [F.when(fewer, F.col(one)).otherwise(F.col(other)).alias(one) for one, other in zip(columns, columns[2:] + columns[:2])]
    enough = F.col("stars_a") >= min_similarity * F.col("stars_b")
    met = met.select(*swapped).where(enough).distinct()
    own = stars.select(F.col("actor_id").alias("a"), "repo_id")
    other = stars.select(F.col("actor_id").alias("b"), "repo_id")
    shared = F.count(F.lit(1))
    links = (
        met.join(own, "a").join(other, ["b", "repo_id"]).groupBy(*columns).agg(shared.alias("shared"))
        .where(_similarity(F.col("shared"), "stars_a", "stars_b") >= min_similarity)
        .select("a", "b")
        .union(accounts.where("actor_id <> first").select(F.col("actor_id").alias("a"), F.col("first").alias("b")))
        .checkpoint()
    )
    roots = component_roots(links)
    # A group's smallest account has no root of its own.
    members = roots.union(roots.select("root", "root").distinct())
    return members.join(accounts, members.node == accounts.actor_id).select(
        "actor_id", F.col("root").alias("group_id"), "stars"
    )
