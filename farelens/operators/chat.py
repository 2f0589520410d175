"""Parse chat bot commands and build their replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import evaluate_once, aliased_columns
from farelens.functions.messages import ERROR_REPLY, HELP_REPLY, WAIT_REPLY
from farelens.functions.strict_json import parse_json
from farelens.functions.text import escape_html, strip

_UPDATE_SCHEMA = "struct<message struct<chat struct<id string>, text string>>"


def commands(updates: DataFrame, chat_id: int | str) -> DataFrame:
    """Extract the `/check` and `/help` commands sent from `chat_id`. Redelivered updates are not deduplicated."""

    def extract_chat_text(update: Column) -> Column:
        message = update["message"]
        return F.when(message["chat"]["id"] == str(chat_id), strip(message["text"]))

    command = evaluate_once(parse_json("payload", _UPDATE_SCHEMA), extract_chat_text)
    return updates.select("update_id", "received_at", command.alias("command")).filter(
        "command IN ('/check', '/help')"
    )


def digest_requests(updates: DataFrame, chat_id: int | str) -> DataFrame:
    """Return `/check` requests and their arrival times, deduplicated by `update_id`."""
    return (
        commands(updates, chat_id)
        .filter("command = '/check'")
        .drop("command")
        .dropDuplicates(["update_id"])
    )


def build_replies(
    commands_df: DataFrame, digest: DataFrame, error_message: str | None = None
) -> DataFrame:
    """Build the replies to each command.

    `/help` gets the help text. `/check` gets a wait message followed by the headline of `digest`, or by
    `error_message` if the digest could not be built.
    """
    headline = digest.filter(
        "section IN ('no_prices', 'no_flights', 'count', 'cheapest_now')"
    ).agg(
        F.struct(
            *aliased_columns(
                offers="coalesce(max(n), 0)",
                cheapest_price="max(price)",
                reply="array_join(sort_array(collect_list(struct(section = 'cheapest_now', line))).line, '\\n')",
            )
        )
    )
    result_kind = "digest" if error_message is None else "error"
    kinds_expr = f"posexplode(if(command = '/help', array('help'), array('wait', '{result_kind}'))) AS (pos, kind)"
    replies = commands_df.selectExpr("*", kinds_expr).withColumn(
        "facts", F.when(F.col("kind") == "digest", headline.scalar())
    )
    error_reply = F.concat(F.lit(ERROR_REPLY), escape_html(F.lit(error_message or "")))
    static_reply = (
        F.when(F.col("kind") == "help", HELP_REPLY)
        .when(F.col("kind") == "wait", WAIT_REPLY)
        .otherwise(error_reply)
    )
    return replies.select(
        "update_id",
        "received_at",
        *aliased_columns(position="pos + 1"),
        "kind",
        "facts.offers",
        "facts.cheapest_price",
        F.coalesce("facts.reply", static_reply).alias("reply"),
    )
