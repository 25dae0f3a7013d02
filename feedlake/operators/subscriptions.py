"""Subscription requests: flattening, validation, redaction and feed selection.

A venue request names channels and products in one of two shapes: a list
of ``{"name", "product_ids"}`` objects, or channel names that share a
top-level ``product_ids``.  An index-vendor request is an action with a
single symbol as ``params``; an ``auth`` action carries a credential in the
same member, so no output of this module ever copies it.

The pairs of a request are built as an array inside its own row, so the
flattening needs no shuffle; distinct pairs per request come from
``array_distinct``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.json import (
    as_string,
    kind_of_text,
    kind_of_variant,
    member,
    strict_json,
    string_array,
    string_member,
    with_strict_json,
)
from feedlake.operators.joins import broadcast_if_small
from feedlake.operators.messages import channel_of, product_of

REDACTED = "[redacted]"


def parse_requests(requests: DataFrame, text: str = "request") -> DataFrame:
    """Add ``req``: the request as a VARIANT when it is exactly one JSON object, else NULL."""
    parsed = with_strict_json(requests, text, "_req")
    return parsed.withColumn(
        "req", F.when(kind_of_text(F.col(text), F.col("_req")) == "object", F.col("_req"))
    ).drop("_req")


def _channel_pairs(req: Column) -> Column:
    """array<struct<channel, product_id>> named by a venue subscribe request (with repeats)."""
    top = string_array(member(req, "product_ids"))
    chans = F.try_variant_get(member(req, "channels"), "$", "array<variant>")

    def pairs_of(ch: Column) -> Column:
        k = kind_of_variant(ch)
        name = F.when(k == "object", string_member(ch, "name")).when(k == "string", as_string(ch))
        own = F.when(k == "object", string_array(member(ch, "product_ids")))
        products = F.when(k == "object", F.coalesce(own, top)).when(k == "string", top)
        return F.transform(
            F.coalesce(products, F.array().cast("array<string>")),
            lambda p: F.struct(name.alias("channel"), p.alias("product_id")),
        )

    pairs = F.flatten(F.transform(chans, pairs_of))
    pairs = F.filter(pairs, lambda x: x["channel"].isNotNull())
    is_subscribe = string_member(req, "type") == "subscribe"
    return F.when(is_subscribe & chans.isNotNull(), F.array_distinct(pairs))


def _action_pairs(req: Column) -> Column:
    """One (NULL, params) pair for a subscribe action whose params is a string."""
    is_subscribe = string_member(req, "action") == "subscribe"
    params = string_member(req, "params")
    return F.when(
        is_subscribe & params.isNotNull(),
        F.array(F.struct(F.lit(None).cast("string").alias("channel"), params.alias("product_id"))),
    )


def expand_channel_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct (request_id, channel, product_id) of venue subscribe requests."""
    p = parse_requests(requests)
    p = p.select("request_id", "conn_id", "sent_at", F.explode(_channel_pairs(F.col("req"))).alias("pair"))
    return p.select("request_id", "conn_id", "sent_at", "pair.channel", "pair.product_id")


def expand_action_requests(requests: DataFrame) -> DataFrame:
    """One row per subscribe action: its symbol as product_id and a NULL channel; auth is dropped."""
    p = parse_requests(requests)
    p = p.select("request_id", "conn_id", "sent_at", F.explode(_action_pairs(F.col("req"))).alias("pair"))
    return p.select("request_id", "conn_id", "sent_at", "pair.channel", "pair.product_id")


def subscription_pairs(requests: DataFrame) -> DataFrame:
    """Pairs of both request forms together: request_id, conn_id, sent_at, channel, product_id."""
    p = parse_requests(requests)
    both = F.concat(
        F.coalesce(_channel_pairs(F.col("req")), F.array().cast("array<struct<channel:string,product_id:string>>")),
        F.coalesce(_action_pairs(F.col("req")), F.array().cast("array<struct<channel:string,product_id:string>>")),
    )
    p = p.select("request_id", "conn_id", "sent_at", F.explode(both).alias("pair"))
    return p.select("request_id", "conn_id", "sent_at", "pair.channel", "pair.product_id")


def confirmed_pairs(acknowledgements: DataFrame) -> DataFrame:
    """(conn_id, received_at, channel, product_id) for every pair that an accepted ``subscriptions`` message lists."""
    channels = F.try_variant_get(member(F.col("payload"), "channels"), "$", "array<variant>")
    listed = acknowledgements.select("conn_id", "received_at", F.explode(channels).alias("entry"))
    listed = listed.select(
        "conn_id", "received_at", string_member(F.col("entry"), "name").alias("channel"),
        F.explode(string_array(member(F.col("entry"), "product_ids"))).alias("product_id"),
    )
    return listed.where("channel is not null")


def connection_subscriptions(requests: DataFrame) -> DataFrame:
    """Distinct (conn_id, channel, product_id) asked for, first time asked and number of requests."""
    pairs = subscription_pairs(requests)
    return pairs.groupBy("conn_id", "channel", "product_id").agg(
        F.min("sent_at").alias("first_sent_at"), F.count_distinct("request_id").alias("requests")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Kind, number of pairs and the first problem of every request."""
    p = parse_requests(requests)
    req = F.col("req")
    action = string_member(req, "action")
    kind = (
        F.when(string_member(req, "type") == "subscribe", F.lit("subscribe"))
        .when(action == "subscribe", F.lit("action_subscribe"))
        .when(action == "auth", F.lit("auth"))
    )
    count = lambda found: F.when(found.isNotNull(), F.size(found)).otherwise(0)  # size(NULL) is -1 without ANSI mode
    pairs = count(_channel_pairs(req)) + count(_action_pairs(req))
    p = p.select("request_id", "conn_id", "req", kind.alias("kind"), pairs.cast("long").alias("pairs"))
    reason = (
        F.when(F.col("req").isNull(), F.lit("malformed_json"))
        .when(F.col("kind").isNull(), F.lit("unknown_shape"))
        .when(F.col("kind").isin("subscribe", "action_subscribe") & (F.col("pairs") == 0), F.lit("empty"))
    )
    return p.select(
        "request_id", "conn_id", "kind",
        F.when(F.col("kind") == "auth", F.lit(0).cast("long")).otherwise(F.col("pairs")).alias("pairs"),
        reason.alias("reason"),
    )


def redact_credentials(requests: DataFrame) -> DataFrame:
    """Requests with every auth credential replaced by "[redacted]".

    Unreadable text that mentions ``auth`` becomes NULL, since it may hold a
    truncated credential.
    """
    p = parse_requests(requests)
    req = F.col("req")
    is_auth = string_member(req, "action") == "auth"
    members = F.try_variant_get(req, "$", "map<string,variant>")
    secret = F.parse_json(F.lit(f'"{REDACTED}"'))
    redacted = F.to_json(
        F.transform_values(members, lambda k, v: F.when(k == "params", secret).otherwise(v))
    )
    out = (
        F.when(F.col("request").isNull(), F.lit(None).cast("string"))
        .when(is_auth, redacted)
        .when(req.isNull() & F.col("request").contains("auth") & strict_json(F.col("request")).isNull(), F.lit(None))
        .otherwise(F.col("request"))
    )
    return p.select("request_id", "conn_id", "sent_at", out.alias("request"))


def subscribed_channels(pairs: DataFrame) -> DataFrame:
    """Per (conn_id, product_id): whether any request left the channel open, and the channels named."""
    return pairs.groupBy("conn_id", "product_id").agg(
        F.max(F.col("channel").isNull()).alias("any_channel"),
        F.collect_set("channel").alias("channels"),
    )


def with_subscription_match(
    messages: DataFrame, pairs: DataFrame, channel: Column | None = None, product: Column | None = None
) -> DataFrame:
    """Add ``channel``, ``product_id`` and ``subscribed`` to accepted messages.

    ``channel`` and ``product`` say how a message reveals them; by default
    the channel follows the venue's message type and the product is the
    string member ``product_id``.  A message matches a subscription of its
    connection with exactly its product and a NULL or equal channel.  The
    lookup has one row per (conn_id, product_id), so the join never
    duplicates a message, and it is broadcast only after counting it.
    """
    channel = channel if channel is not None else channel_of(F.col("key"))
    product = product if product is not None else product_of(F.col("payload"))
    subs = broadcast_if_small(subscribed_channels(pairs))
    m = messages.withColumn("channel", channel).withColumn("product_id", product)
    j = m.join(subs, ["conn_id", "product_id"], "left")
    matched = F.coalesce(F.col("any_channel"), F.lit(False)) | F.coalesce(
        F.array_contains(F.col("channels"), F.col("channel")), F.lit(False)
    )
    return j.withColumn("subscribed", matched).drop("any_channel", "channels")


def filter_subscribed(
    messages: DataFrame,
    pairs: DataFrame,
    keep_unscoped: bool = True,
    channel: Column | None = None,
    product: Column | None = None,
) -> DataFrame:
    """Messages a connection asked for; with ``keep_unscoped`` also those naming no product.

    ``pairs`` holds conn_id, channel and product_id per subscription (from
    ``subscription_pairs``); it may be static while ``messages`` streams.
    """
    m = with_subscription_match(messages, pairs, channel, product)
    keep = F.col("subscribed")
    if keep_unscoped:
        keep = keep | F.col("product_id").isNull()
    return m.filter(keep)
