"""What the past of cards tells: features of a purchase, and merchants where card data may have been stolen."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from txnrisk.functions.columns import haversine_km
from txnrisk.sources.store import latest_by_key

DAY = 86_400


def card_history_features(purchases: DataFrame, block_days: int = 7) -> DataFrame:
    """Per purchase, how it differs from the earlier ones of the same card.

    A repeated ``trans_num`` counts once, with its smallest ``row_index``, and purchases
    of the same second are not each other's past. A card's time is cut into blocks: a
    purchase adds what its own block held before it to the totals of earlier blocks, so
    even a card with a large share of all purchases is spread over many tasks.
    """
    amount = F.when(~F.isnan("amt"), F.col("amt"))
    rows = latest_by_key(purchases, ("trans_num",), [F.asc("row_index")]).select(
        "row_index", "cc_num", "unix_time", "merch_lat", "merch_long", amount.alias("amt"),
        F.floor(F.col("unix_time") / (DAY * block_days)).alias("block"),
        F.struct("unix_time", "row_index", "merch_lat", "merch_long").alias("purchase"))
    totals = {"n": F.count("row_index"), "n_amounts": F.count("amt"), "amount": F.sum("amt"), "last": F.max("purchase")}
    blocks = rows.groupBy("cc_num", "block").agg(*[total.alias(name) for name, total in totals.items()])
    earlier_blocks = Window.partitionBy("cc_num").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.select("cc_num", "block", *[
        (F.max(name) if name == "last" else F.sum(name)).over(earlier_blocks).alias(f"earlier_{name}") for name in totals])
    in_block = Window.partitionBy("cc_num", "block").orderBy("unix_time").rangeBetween(Window.unboundedPreceding, -1)
    past = rows.withColumns({name: total.over(in_block) for name, total in totals.items()}).join(
        earlier, ["cc_num", "block"])
    total = lambda name: F.coalesce(name, F.lit(0)) + F.coalesce(f"earlier_{name}", F.lit(0))
    last = F.coalesce("last", "earlier_last")
    km = haversine_km(last["merch_lat"], last["merch_long"], "merch_lat", "merch_long")
    return past.select(
        "row_index",
        total("n").alias("n_before"),
        ((F.col("unix_time") - last["unix_time"]) / 3600).alias("hours_since_last"),
        F.try_divide("amt", F.try_divide(total("amount"), total("n_amounts"))).alias("amt_vs_card_avg"),
        F.when(~F.isnan(km), km).alias("km_from_last"))


@F.pandas_udf(StringType())
def merchant_name(names: pd.Series) -> pd.Series:
    """The name composed (NFC), with case folded and without outer white space; null if nothing is left."""
    return names.map(lambda name: unicodedata.normalize("NFC", name).casefold().strip() or None, na_action="ignore")


def compromised_merchants(history: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant, how many of the cards used there saw their first fraud within ``days``.

    A use is a legitimate purchase before the card's first fraud. ``lift`` compares a
    merchant's share of hit cards with that of all merchants; it is null if no card was
    hit. Purchases are reduced to one row per card and spelling before names are compared.
    """
    frauds = history.where("is_fraud = 1").groupBy("cc_num").agg(F.min("unix_time").alias("first_fraud"))
    uses = history.where("is_fraud = 0 and merchant is not null").select("cc_num", "merchant", "unix_time").join(
        frauds, "cc_num", "left").where("first_fraud is null or unix_time < first_fraud")
    # The last use is the closest one to the fraud.
    spellings = uses.groupBy("cc_num", "first_fraud", "merchant").agg(F.max("unix_time").alias("last_use"))
    hit = F.coalesce(F.col("first_fraud") - F.col("last_use") <= days * DAY, F.lit(False))
    cards = spellings.select("cc_num", merchant_name("merchant").alias("merchant"), hit.alias("hit")).where(
        "merchant is not null").groupBy("merchant", "cc_num").agg(F.max("hit").alias("hit"))
    merchants = cards.groupBy("merchant").agg(F.count(F.lit(1)).alias("n_cards"), F.count_if("hit").alias("n_hit"))
    usual = merchants.agg((F.sum("n_hit") / F.sum("n_cards")).alias("rate")).scalar()
    rate = F.col("n_hit") / F.col("n_cards")
    return merchants.select("merchant", "n_cards", "n_hit", rate.alias("hit_rate"), F.try_divide(rate, usual).alias("lift"))
