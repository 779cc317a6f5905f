"""Market-basket analysis: baskets per invoice, frequent itemsets, association
rules with their metrics, strong rules, per-country rule tables and product
recommendations from rules.

Itemsets are grown item by item and counted in bitmaps of baskets
(``functions/basket_bits.py``).  The baskets of all countries are mined at once, by
intersecting the sets of baskets that items occur in.  Rules are derived from the
itemsets: every split of an itemset into two non-empty sides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.basket_bits import BASKETS, count_sets, packer
from kestrel.functions.columns import ts_literal
from kestrel.operators.ordering import materialize, with_position
from kestrel.plans.retail import valid_sales
from kestrel.session import run_dir
from kestrel.sources.io import store_table
from kestrel.sources.tables import read_table

SEP = "\u0001"
#: The country with most baskets.  A support of 1% among a handful of baskets would admit every subset of each.
MAIN_COUNTRY = "Netherlands"
#: Blocks of baskets that a task counts in, and itemsets that are looked up there at a time.
BLOCKS_PER_TASK, SETS_PER_CHUNK = 8, 1000


def items_by(lines: DataFrame, keys: list[str], item: str) -> DataFrame:
    """Per ``keys`` the sorted distinct values of ``item`` whose summed quantity there is positive.

    Lines are moved once, to where their basket is put together: hardly any repeat an item of
    their basket, so adding quantities up before that would save nothing.
    """
    per_item = lines.select(*keys, item, "quantity").repartition(*keys).groupBy(*keys, item).agg(F.sum("quantity").alias("_q")).where(F.col("_q") > 0)
    return per_item.groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias("items"))


def baskets_from_lines(lines: DataFrame) -> DataFrame:
    """Per invoice the sorted distinct stock codes whose summed quantity there is positive."""
    return items_by(lines, ["invoice"], "stock_code")


def country_baskets(lines: DataFrame, item: str) -> DataFrame:
    """Per country and invoice the sorted distinct values of ``item`` whose summed quantity there is positive."""
    return items_by(lines, ["country", "invoice"], item)


def country_lines(spark: SparkSession, data_dir: str, country: str) -> DataFrame:
    """Valid sales lines of one country.  Outlier clamping is left out: it only
    scales quantities and prices, so it cannot change which items a basket holds."""
    return valid_sales(read_table(spark, data_dir, "invoice_lines")).where(F.col("country") == country)


def frequent_itemsets_of(baskets: DataFrame, min_support: float, max_len: int | None = None) -> DataFrame:
    """Itemsets with support >= min_support (count / baskets, in double precision), of up to ``max_len`` items if given.

    Baskets are packed once into blocks of bits.  Two frequent sets that differ in their last
    item make a longer one, which is counted block by block, so a task needs one block at a
    time and only counts are moved.
    """
    baskets = materialize(baskets)
    n = baskets.count()
    support = F.col("count") / F.lit(float(n))
    placed = baskets.select(F.monotonically_increasing_id().alias("place"), "items")
    held = placed.select("place", F.explode(F.array_distinct("items")).alias("item"))
    single = materialize(held.groupBy("item").agg(F.count("*").alias("count")).where(support >= float(min_support)))
    numbered = materialize(with_position(single, ["item"], name="number").withColumn("number", (F.col("number") - 1).cast("int")))
    n_items = numbered.count()
    blocks = (held.join(F.broadcast(numbered.select("item", "number")), "item")
              .select(F.expr(f"place div {BASKETS}").alias("block"), (F.col("place") % BASKETS).alias("place"), "number")
              .groupBy("block").applyInArrow(packer(n_items), "bits binary, width int"))
    blocks = materialize(blocks.repartition(1 + n // (BLOCKS_PER_TASK * BASKETS)))
    frequent, size, found = numbered.select(F.array(F.struct("number", "item")).alias("set"), "count"), 1, []
    n_sets = n_items
    while n_sets and (max_len is None or size <= max_len):
        found.append(frequent.select(F.col("set.item").alias("itemset"), F.lit(size).alias("n_items"), "count", support.alias("support")))
        if size != max_len:
            frequent = materialize(longer_sets(frequent, size, blocks, 1 + n_sets // SETS_PER_CHUNK)
                                   .where((F.col("count") > 0) & (support >= float(min_support))))
            n_sets = frequent.count()
        size += 1
    if not found:
        return baskets.sparkSession.createDataFrame([], "itemset array<string>, n_items int, count bigint, support double")
    return reduce(DataFrame.unionByName, found)


def longer_sets(frequent: DataFrame, size: int, blocks: DataFrame, chunks: int) -> DataFrame:
    """The sets of ``size`` + 1 items whose first ones, with either of the last two, are in ``frequent(set, count)``, with their counts."""
    families = frequent.groupBy(F.slice("set", 1, size - 1).alias("first")).agg(
        F.array_sort(F.collect_list(F.element_at("set", -1))).alias("lasts"))
    pairs = families.select("first", "lasts", F.posexplode("lasts").alias("i", "last")).where(F.col("i") + 1 < F.size("lasts")).select(
        F.concat("first", F.array("last")).alias("held"), F.slice("lasts", F.col("i") + 2, F.size("lasts")).alias("others"))
    asked = pairs.groupBy(F.pmod(F.xxhash64("held"), F.lit(chunks)).alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("held", "others"))).alias("asked"))
    numbers = F.transform("asked", lambda a: F.struct(a["held"]["number"].alias("held"), a["others"]["number"].alias("others")))
    counts = (blocks.crossJoin(F.broadcast(asked.select("chunk", numbers.alias("asked")))).mapInArrow(count_sets, "chunk long, counts array<long>")
              .select("chunk", F.posexplode("counts").alias("i", "count")).groupBy("chunk", "i").agg(F.sum("count").alias("count")))
    sets = F.flatten(F.transform("asked", lambda a: F.transform(a["others"], lambda o: F.concat(a["held"], F.array(o)))))
    return asked.select("chunk", F.posexplode(sets).alias("i", "set")).join(counts, ["chunk", "i"]).select("set", "count")


def rules_from_itemsets(itemsets: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Every split A -> B of each frequent itemset of two or more items, with support,
    confidence, lift, leverage and conviction (null at confidence 1)."""
    group = list(group or [])
    itemsets = materialize(itemsets)
    multi = itemsets.where(F.col("n_items") >= 2)
    masks = multi.select(*group, "itemset", "support",
                         F.explode(F.expr("sequence(1L, shiftleft(1L, n_items) - 2)")).alias("_mask"))
    split = masks.select(
        *group, "support",
        F.expr("filter(itemset, (x, i) -> shiftright(_mask, i) & 1 = 1)").alias("antecedents"),
        F.expr("filter(itemset, (x, i) -> shiftright(_mask, i) & 1 = 0)").alias("consequents"))
    sup = itemsets.select(*group, F.array_join("itemset", SEP).alias("_key"), F.col("support").alias("_s"))
    a = sup.withColumnRenamed("_key", "_akey").withColumnRenamed("_s", "antecedent_support")
    b = sup.withColumnRenamed("_key", "_ckey").withColumnRenamed("_s", "consequent_support")
    rules = (split.withColumn("_akey", F.array_join("antecedents", SEP))
                  .withColumn("_ckey", F.array_join("consequents", SEP))
                  .join(a, [*group, "_akey"]).join(b, [*group, "_ckey"]))
    conf = F.col("support") / F.col("antecedent_support")
    return rules.select(
        *group, "antecedents", "consequents", "antecedent_support", "consequent_support", "support",
        conf.alias("confidence"),
        (conf / F.col("consequent_support")).alias("lift"),
        (F.col("support") - F.col("antecedent_support") * F.col("consequent_support")).alias("leverage"),
        F.when(conf >= 1, None).otherwise((1 - F.col("consequent_support")) / (1 - conf)).alias("conviction"))


def baskets(spark: SparkSession, data_dir: str, country: str = "France") -> DataFrame:
    """One country's invoices with their sets of stock codes."""
    return baskets_from_lines(country_lines(spark, data_dir, country))


def frequent_itemsets(spark: SparkSession, data_dir: str, country: str = MAIN_COUNTRY,
                      min_support: float = 0.01) -> DataFrame:
    """All itemsets bought together in at least ``min_support`` of one country's baskets.

    There is no cap on size: with few baskets the result can be very large, so raise ``min_support`` there.
    """
    return frequent_itemsets_of(baskets(spark, data_dir, country), min_support)


def association_rules(spark: SparkSession, data_dir: str, country: str = MAIN_COUNTRY,
                      min_support: float = 0.01) -> DataFrame:
    """Association rules of one country's baskets with their metrics."""
    return rules_from_itemsets(frequent_itemsets(spark, data_dir, country, min_support))


def strong_rules(spark: SparkSession, data_dir: str, country: str = MAIN_COUNTRY, min_support: float = 0.01,
                 min_sup: float = 0.05, min_conf: float = 0.1, min_lift: float = 5.0) -> DataFrame:
    """Rules passing support, confidence and lift thresholds, ranked by confidence."""
    rules = association_rules(spark, data_dir, country, min_support).where(
        (F.col("support") > min_sup) & (F.col("confidence") > min_conf) & (F.col("lift") > min_lift))
    order = [F.col("confidence").desc(), F.col("lift").desc(), F.array_join("antecedents", ","),
             F.array_join("consequents", ",")]
    ranked = with_position(rules, order, name="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def rule_recommend(spark: SparkSession, data_dir: str, country: str = MAIN_COUNTRY, min_support: float = 0.01,
                   rec_count: int = 1) -> DataFrame:
    """For every product in some antecedent: the smallest consequent code of its best rules by lift."""
    rules = association_rules(spark, data_dir, country, min_support)
    per_product = rules.select(F.explode("antecedents").alias("stock_code"), "consequents", "lift", "confidence",
                               F.array_join("antecedents", ",").alias("_a"), F.array_join("consequents", ",").alias("_c"))
    w = Window.partitionBy("stock_code").orderBy(F.col("lift").desc(), F.col("confidence").desc(), "_a", "_c")
    return (per_product.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= rec_count)
            .select("stock_code", "rank", F.element_at("consequents", 1).alias("recommended_code"), "lift"))


def country_itemsets(baskets: DataFrame, min_support: float, max_len: int) -> DataFrame:
    """Itemsets of up to ``max_len`` items that are frequent among a country's ``baskets(country, invoice, items)``.

    Returns country, itemset, n_items, count and support.  Every 64 baskets of a country are
    one cell, and a set has a word of 64 bits for each cell that it occurs in.  Two sets
    that differ in their last item make a longer one, which lies in the baskets of both.
    All countries grow their sets together, and a large country is spread over its cells.
    """
    sizes = materialize(baskets.groupBy("country").agg(F.count("*").alias("n")))
    placed = with_position(baskets, ["invoice"], ["country"], "place")
    cells = placed.select("country", F.expr("(place - 1) div 64 AS cell"), F.expr("shiftleft(1L, int((place - 1) % 64)) AS bits"),
                          F.explode("items").alias("item"))
    level = materialize(cells.groupBy("country", "cell", "item").agg(F.bit_or("bits").alias("bits")).withColumn("before", F.lit("")))
    found = []
    for size in range(1, max_len + 1):
        counts = level.groupBy("country", "before", "item").agg(F.sum(F.bit_count("bits")).alias("count"))
        frequent = materialize(counts.join(sizes, "country").withColumn("support", F.col("count") / F.col("n"))
                               .where(F.col("support") >= float(min_support)).drop("n"))
        items = F.split(F.concat("before", "item"), SEP)
        found.append(frequent.select("country", items.alias("itemset"), F.lit(size).alias("n_items"), "count", "support"))
        if size < max_len:
            kept = materialize(level.join(frequent, ["country", "before", "item"], "left_semi"))
            x, y = kept.alias("x"), kept.alias("y")
            level = (x.join(y, (F.col("x.country") == F.col("y.country")) & (F.col("x.before") == F.col("y.before"))
                            & (F.col("x.cell") == F.col("y.cell")) & (F.col("x.item") < F.col("y.item")))
                     .select("x.country", "x.cell", F.concat("x.before", "x.item", F.lit(SEP)).alias("before"), "y.item",
                             F.col("x.bits").bitwiseAND(F.col("y.bits")).alias("bits")).where("bits <> 0"))
    return reduce(DataFrame.unionByName, found)


def rules_of_countries(baskets: DataFrame, path: str, min_support: float, min_baskets: int, max_len: int) -> DataFrame:
    """Rules of every country with at least ``min_baskets`` of ``baskets(country, invoice, items)``, stored at ``path`` by country."""
    baskets = materialize(baskets)
    large = baskets.groupBy("country").agg(F.count("*").alias("n")).where(F.col("n") >= min_baskets)
    sets = country_itemsets(baskets.join(large.select("country"), "country"), min_support, max_len)
    return store_table(rules_from_itemsets(sets, ["country"]), path, partition_by=["country"])


def country_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01, min_baskets: int = 100,
                  max_len: int = 4, out_dir: str | None = None) -> DataFrame:
    """Mine rules for every country with at least ``min_baskets`` baskets and store them by country."""
    baskets = country_baskets(valid_sales(read_table(spark, data_dir, "invoice_lines")), "stock_code")
    return rules_of_countries(baskets, out_dir or run_dir(spark, "country_rules"), min_support, min_baskets, max_len)


def description_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable baskets: every country's invoices with the names of their products.

    Names are compared exactly, so another case or a trailing blank makes another product.
    """
    return country_baskets(valid_sales(read_table(spark, data_dir, "invoice_lines")), "description")


def applying_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Each of ``baskets(country, invoice, items)`` with the antecedents it holds and what rules suggest for them.

    A basket meets only the rules of its country whose rarest antecedent it holds, and is
    searched for the others on the spot, so rules that don't apply are never moved.  ``items``
    keeps only the codes that some rule of the country names.  ``suggested`` lists codes with
    their highest lift, best first: by lift to 10 decimals, then by code.
    """
    named = rules.select("country", F.explode(F.concat("antecedents", "consequents")).alias("code")).distinct()
    held = materialize(baskets.select("country", "invoice", F.explode("items").alias("code")).join(named, ["country", "code"])
                       .groupBy("country", "invoice").agg(F.collect_list("code").alias("items"))
                       .select("country", "invoice", "items", F.explode("items").alias("code")))
    counts = held.groupBy("country", "code").agg(F.count("*").alias("n"))
    suggested = rules.select("country", "antecedents", F.explode("consequents").alias("recommended_code"), "lift")
    entry = F.struct((-F.round("lift", 10)).alias("order"), "recommended_code", "lift")
    suggested = (suggested.groupBy("country", "antecedents", "recommended_code").agg(F.max("lift").alias("lift"))
                 .groupBy("country", "antecedents").agg(F.array_sort(F.collect_list(entry)).alias("suggested")))
    rarest = (suggested.select("country", "antecedents", F.explode("antecedents").alias("code")).join(counts, ["country", "code"])
              .groupBy("country", "antecedents").agg(F.min_by("code", F.struct("n", "code")).alias("code")))
    index = materialize(suggested.join(rarest, ["country", "antecedents"]))
    return (held.join(index, ["country", "code"]).where(F.size(F.array_except("antecedents", "items")) == 0)
            .select("country", "invoice", "items", "antecedents", "suggested"))


def best_new(n: int) -> Column:
    """The first ``n`` of ``suggested`` that are not in ``items``.

    A code among a basket's ``n`` best is also among the ``n`` best of the antecedents that
    give it its highest lift, so the others need not be compared.  They lie among the first
    ``n`` and as many more as the basket has items.
    """
    first = F.slice("suggested", 1, F.size("items") + n)
    return F.slice(F.filter(first, lambda s: ~F.array_contains("items", s["recommended_code"])), 1, n)


def suggest_by_rules(baskets: DataFrame, rules: DataFrame, rec_count: int = 5) -> DataFrame:
    """The ``rec_count`` codes that rules suggest most strongly for each of ``baskets(country, invoice, items)``.

    A rule applies to baskets of its country that hold all its antecedents.  A code's lift is
    the highest of the applying rules; lifts are compared to 10 decimals, ties by code.
    """
    new = applying_rules(baskets, rules).select("country", "invoice", F.inline(best_new(rec_count)))
    best = new.groupBy("country", "invoice", "recommended_code").agg(F.max("lift").alias("lift"))
    order = Window.partitionBy("country", "invoice").orderBy(F.round("lift", 10).desc(), "recommended_code")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rec_count)
            .select("country", "invoice", "rank", "recommended_code", "lift"))


def basket_recommend(spark: SparkSession, data_dir: str, rec_count: int = 5, min_support: float = 0.01, min_baskets: int = 100,
                     max_len: int = 4) -> DataFrame:
    """Products to add to every basket, by the association rules of its country."""
    rules = country_rules(spark, data_dir, min_support, min_baskets, max_len)
    baskets = country_baskets(valid_sales(read_table(spark, data_dir, "invoice_lines")), "stock_code")
    return suggest_by_rules(materialize(baskets), rules, rec_count)


def left_out_hits(baskets: DataFrame, rules: DataFrame, rec_count: int = 5) -> DataFrame:
    """For each of ``baskets(country, invoice, items)``, how many items rules would suggest if just that item were missing.

    No basket is copied for its items.  Leaving out an item only takes away the rules that
    need it, so every code outside the basket keeps its best rule, and for each antecedent of
    that rule the best one without it.  An item is a hit if fewer than ``rec_count`` of these
    codes come before it.
    """
    code = ["country", "invoice", "recommended_code"]
    applying = applying_rules(baskets, rules)
    held = F.filter("suggested", lambda s: F.array_contains("items", s["recommended_code"]))
    inside = (applying.select("country", "invoice", F.inline(held)).groupBy(*code).agg(F.round(F.max("lift"), 10).alias("lift"))
              .withColumn("inside", F.lit(True)))
    found = applying.select("country", "invoice", "antecedents", F.inline(best_new(rec_count))).withColumn("lift", F.round("lift", 10)).withColumn(
        "needed", F.first("antecedents").over(Window.partitionBy(*code).orderBy(F.desc("lift"))))
    longest = rules.agg(F.max(F.size("antecedents"))).first()[0] or 0
    without = [F.max(F.when(~F.array_contains("antecedents", F.get("needed", F.lit(i))), F.col("lift"))) for i in range(longest)]
    outside = found.groupBy(*code).agg(F.max("lift").alias("lift"), F.first("needed").alias("needed"),
                                       F.array(*without).cast("array<double>").alias("without")).withColumn("inside", F.lit(False))
    best = outside.unionByName(inside, allowMissingColumns=True)
    entry = F.struct(F.col("recommended_code").alias("code"), "lift", "needed", "without")
    judged = best.groupBy("country", "invoice").agg(F.collect_list(F.when(F.col("inside"), entry)).alias("left_out"),
                                                    F.collect_list(F.when(~F.col("inside"), entry)).alias("others"))

    def comes_before(other, item):
        place = F.array_position(other["needed"], item["code"]).cast("int")
        lift = F.when(place == 0, other["lift"]).otherwise(F.get(other["without"], place - 1))
        return F.coalesce((lift > item["lift"]) | ((lift == item["lift"]) & (other["code"] < item["code"])), F.lit(False))

    hits = F.filter("left_out", lambda item: F.size(F.filter("others", lambda other: comes_before(other, item))) < rec_count)
    return (baskets.join(judged.select("country", "invoice", F.size(hits).alias("n_hits")), ["country", "invoice"], "left")
            .select("country", "invoice", F.size("items").cast("long").alias("n_items"), F.coalesce("n_hits", F.lit(0)).cast("long").alias("n_hits")))


def basket_backtest(spark: SparkSession, data_dir: str, cutoff: str = "2023-09-16 00:00:00", rec_count: int = 5, min_support: float = 0.01,
                    min_baskets: int = 100, max_len: int = 4) -> DataFrame:
    """Judge the suggestions: leave each product out of the baskets since ``cutoff`` and see whether earlier rules suggest it."""
    lines = valid_sales(read_table(spark, data_dir, "invoice_lines"))
    earlier = F.col("invoice_date") < ts_literal(cutoff)
    rules = rules_of_countries(country_baskets(lines.where(earlier), "stock_code"), run_dir(spark, "basket_backtest"), min_support,
                               min_baskets, max_len)
    later = country_baskets(lines.where(~earlier), "stock_code").where(F.size("items") >= 2)
    return left_out_hits(materialize(later), rules, rec_count)


BASKETS_SQL = """
WITH l AS (
  SELECT * FROM invoice_lines
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
    AND customer_id IS NOT NULL AND country IS NOT NULL AND ingested_at IS NOT NULL
    AND strpos(invoice, 'C') = 0 AND quantity > 0 AND price > 0 AND country = 'France'),
q AS (SELECT invoice, stock_code FROM l GROUP BY invoice, stock_code HAVING sum(quantity) > 0)
SELECT invoice, list_sort(list(stock_code)) AS items FROM q GROUP BY invoice
"""
