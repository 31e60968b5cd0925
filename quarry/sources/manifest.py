"""Download manifests built from an exchange listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Request for one symbol's full daily adjusted history as CSV; the symbol is
# appended form-encoded, followed by the key parameter.
QUOTE_URL_PREFIX = (
    "https://quotes.example/query?function=TIME_SERIES_DAILY_ADJUSTED"
    "&outputsize=full&datatype=csv&symbol="
)
QUOTE_URL_SUFFIX = "&apikey=DEMO"


def symbol_manifest(
    listing: DataFrame,
    symbol_col: str = "symbol",
    url_prefix: str = QUOTE_URL_PREFIX,
    url_suffix: str = QUOTE_URL_SUFFIX,
) -> DataFrame:
    """One ``(symbol, file_name, url)`` download entry per listing row.

    The symbol text is kept as is; in the URL it is form-encoded (blank as
    ``+``, ``+`` as ``%2B``).
    """
    sym = F.col(symbol_col)
    return listing.select(
        sym.alias("symbol"),
        F.concat(sym, F.lit(".csv")).alias("file_name"),
        F.concat(F.lit(url_prefix), F.url_encode(sym), F.lit(url_suffix)).alias("url"),
    )
