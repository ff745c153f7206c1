"""Parse current quotes and asset metadata from raw JSON responses."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickwright.functions.documents import (
    array_length,
    as_integer,
    as_number,
    as_object,
    as_text,
    member,
    parse_document,
    parse_object,
)
from tickwright.functions.sql import named, text, with_column_evaluated_once
from tickwright.functions.times import from_epoch_seconds
from tickwright.operators.ranking import top_n_per_key
from tickwright.sources.schemas import SERIES_KEY

# Maps each quote column to the suffix that follows the currency code in its JSON key.
QUOTE_SUFFIXES = {
    "price": "",
    "market_cap": "_market_cap",
    "volume_24h": "_24h_vol",
    "change_24h": "_24h_change",
}


class DocumentField(NamedTuple):
    """A JSON path and the parser for its value.

    If ``by_currency`` is set, the path points to an object keyed by quote currency.
    """

    path: str
    read: Callable[[str], str] = as_text
    by_currency: bool = False


ASSET_FIELDS = {
    "symbol": DocumentField("$.symbol"),
    "asset_name": DocumentField("$.name"),
    "description": DocumentField("$.description.en"),
    "market_cap_rank": DocumentField("$.market_cap_rank", as_integer),
    "n_categories": DocumentField("$.categories", array_length),
    "current_price": DocumentField(
        "$.market_data.current_price", as_number, by_currency=True
    ),
    "market_cap": DocumentField(
        "$.market_data.market_cap", as_number, by_currency=True
    ),
    "total_volume": DocumentField(
        "$.market_data.total_volume", as_number, by_currency=True
    ),
    "circulating_supply": DocumentField("$.market_data.circulating_supply", as_number),
}


def parse_quotes(responses: DataFrame) -> DataFrame:
    """Extract the requested asset's quote from each well-formed response, ignoring other assets."""
    documents = parse_object(
        _filter_successful_responses(responses, "simple_price"), "payload"
    )
    documents = documents.where("document IS NOT NULL")
    quotes = with_column_evaluated_once(
        documents, "quote", as_object("try_element_at(document, coin_id)")
    )
    quote_columns = {
        name: as_number(f"try_element_at(quote, concat(vs_currency, {text(suffix)}))")
        for name, suffix in QUOTE_SUFFIXES.items()
    }
    updated_at = from_epoch_seconds(
        as_number("try_element_at(quote, 'last_updated_at')")
    )
    has_quote = "coalesce(array_size(map_keys(quote)) > 0, false)"
    columns = named(found=has_quote, **quote_columns, last_updated_at=updated_at)
    return quotes.select("response_id", *SERIES_KEY, "fetched_at", *columns)


def get_latest_asset_info(
    responses: DataFrame, fields: Mapping[str, DocumentField] = ASSET_FIELDS
) -> DataFrame:
    """Extract ``fields`` from the latest well-formed metadata document for each series."""
    documents = parse_document(
        _filter_successful_responses(responses, "coin_info"), "payload"
    )
    columns = {}
    for name, field in fields.items():
        value = f"try_variant_get(document, {text(field.path)})"
        columns[name] = field.read(
            member(value, "vs_currency") if field.by_currency else value
        )
    asset_info = documents.where(f"{as_object('document')} IS NOT NULL").select(
        *SERIES_KEY, "response_id", "fetched_at", *named(**columns)
    )
    return top_n_per_key(asset_info, SERIES_KEY, "fetched_at DESC, response_id DESC")


def _filter_successful_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.where(f"endpoint = {text(endpoint)} AND http_status < 400")
