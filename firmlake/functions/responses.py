"""Column expressions that classify logged HTTP responses.

JSON bodies are parsed once with ``try_parse_json`` into a VARIANT, which keeps
the type of every value, so "is an object", "is a non-empty array" and
"is truthy" are plain expressions and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.normalize import siren_of, strip_unicode

# Response labels; the last three leave a key pending so it is tried again.
SETTLED_LABELS = ("success", "no_data", "not_found")
UNSETTLED_LABELS = ("api_error", "network_error", "rate_limited")
# Statuses the HTTP client retries until it gives up: a request failure.
RETRIED_STATUSES = (500, 502, 503, 504)
# Minimum stripped length of an HTML page that counts as a real answer.
MIN_HTML_CHARS = 80

NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_body(body: Column | str) -> Column:
    """The body as VARIANT; SQL NULL when it is NULL or not valid JSON."""
    return F.try_parse_json(_col(body))


def is_json_object(body: Column | str, parsed: Column) -> Column:
    """A valid JSON text whose first significant character is ``{``."""
    return parsed.isNotNull() & _col(body).rlike(r"^[ \t\n\r]*\{")


def has_results(parsed: Column) -> Column:
    """The ``results`` member is an array with at least one element."""
    results = F.try_variant_get(parsed, "$.results", "array<variant>")
    return F.coalesce(F.size(results) >= 1, F.lit(False))


def variant_text(v: Column) -> Column:
    """A JSON value as text: strings verbatim, other values as compact JSON."""
    return F.coalesce(F.try_variant_get(v, "$", "string"), F.when(~F.is_variant_null(v), F.to_json(v)))


def response_label(status: Column | str, body: Column | str) -> Column:
    """Outcome of one logged search-API call; first matching rule wins.

    status 0 or an exhausted retry (500/502/503/504) -> ``network_error``;
    429 -> ``rate_limited``; 404 -> ``not_found``; other non-200 ->
    ``api_error``; 200 with no or unparsable body -> ``network_error``; 200
    with a non-empty ``results`` array -> ``success``; another object -> its
    ``error`` member as text, else ``no_data``; 200 with JSON that is not an
    object -> ``unknown``.
    """
    s = _col(status)
    parsed = parse_body(body)
    obj = is_json_object(body, parsed)
    error = F.try_variant_get(parsed, "$.error", "variant")
    return (F.when(s == 0, F.lit("network_error"))
            .when(s == 429, F.lit("rate_limited"))
            .when(s == 404, F.lit("not_found"))
            .when(s.isin(*RETRIED_STATUSES), F.lit("network_error"))
            .when(s != 200, F.lit("api_error"))
            .when(parsed.isNull(), F.lit("network_error"))
            .when(obj & has_results(parsed), F.lit("success"))
            .when(obj, F.coalesce(variant_text(error), F.lit("no_data")))
            .otherwise(F.lit("unknown")))


def is_settled(label: Column | str) -> Column:
    """Whether a label settles the key (anything but the retryable outcomes)."""
    return ~_col(label).isin(*UNSETTLED_LABELS)


def coarse_label(label: Column | str) -> Column:
    """The two-valued labels of a batch run: ``success`` or ``no_data``."""
    return F.when(_col(label) == "success", F.lit("success")).otherwise(F.lit("no_data"))


def render_url(template: Column | str, siret: Column | str) -> Column:
    """Fill ``{siret}`` with the key and ``{siren}`` with its first nine characters."""
    return F.replace(F.replace(_col(template), F.lit("{siret}"), _col(siret)),
                     F.lit("{siren}"), siren_of(siret))


def _truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: not null, false, 0, "", [] or {}."""
    t = F.schema_of_variant(v)
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
            .when(t == "BOOLEAN", F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(False)))
            .when(t.rlike(NUMERIC_TYPE), F.try_variant_get(v, "$", "double") != 0)
            .when(t == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
            .otherwise(~F.to_json(v).isin("[]", "{}")))


def probe_verdict(kind: Column | str, status: Column | str, body: Column | str,
                  error: Column | str) -> Column:
    """``struct(ok, status, reason)`` judging one probe of a public endpoint."""
    s = _col(status)
    parsed = parse_body(body)
    err_member = F.when(is_json_object(body, parsed), F.try_variant_get(parsed, "$.error", "variant"))
    empty_json = F.to_json(parsed).isin("null", "{}", "[]")
    html_len = F.length(strip_unicode(F.coalesce(_col(body), F.lit(""))))

    def verdict(ok: bool, reason: Column) -> Column:
        return F.struct(F.lit(ok).alias("ok"), s.alias("status"), reason.alias("reason"))

    return (F.when(s == 0, verdict(False, F.concat(F.lit("request_error: "), F.coalesce(_col(error), F.lit("")))))
            .when(s != 200, verdict(False, F.concat(F.lit("http_"), s.cast("string"))))
            .when((_col(kind) == "json") & parsed.isNull(), verdict(False, F.lit("invalid_json")))
            .when((_col(kind) == "json") & empty_json, verdict(False, F.lit("empty_json")))
            .when((_col(kind) == "json") & _truthy(err_member),
                  verdict(False, F.concat(F.lit("json_error:"), variant_text(err_member))))
            .when(_col(kind) == "json", verdict(True, F.lit("ok")))
            .when(html_len < MIN_HTML_CHARS, verdict(False, F.lit("html_too_short")))
            .otherwise(verdict(True, F.lit("ok"))))


def nested_to_json(df):
    """Struct, array and map columns rewritten as compact JSON text; other columns unchanged."""
    from pyspark.sql.types import ArrayType, MapType, StructType
    nested = (ArrayType, MapType, StructType)
    return df.select(*[F.to_json(F.col(f.name), {"ignoreNullFields": "false"}).alias(f.name)
                       if isinstance(f.dataType, nested) else F.col(f.name) for f in df.schema.fields])
