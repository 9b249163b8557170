"""URL canonicalization (RFC 3986, section 6)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAMETERS = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"

_URL_PATTERN = r"(?s)^[\s<]*([A-Za-z][A-Za-z0-9+.-]*://)([^/?#]*@)?([^/?#\s>]*)([^?#]*?)(?:\?([^#]*?))?(?:#.*|[\s>]*)$"
_DEFAULT_PORT = r"^(http://.*?)\.?(?::(?:80)?)?$|^(https://.*?)\.?(?::(?:443)?)?$"
_UNRESERVED_ESCAPE = r"(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonical_url(url: Column) -> Column:
    """Return the URL in canonical form, or null if it is not absolute.

    Lower-cases the scheme and host, normalizes percent escapes, resolves dot segments and sorts query
    parameters. Removes credentials, default ports, tracking parameters and the fragment. Preserves anything
    that may identify a different resource: the scheme, ``www``, path case and the trailing slash.
    """
    scheme, host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 3, 4, 5)
    )
    origin = F.regexp_replace(F.lower(F.concat(scheme, host)), _DEFAULT_PORT, "$1$2")
    parameters = F.filter(
        F.split(_normalize_escapes(query), "&"),
        lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETERS),
    )
    sorted_query = F.regexp_replace(
        F.array_join(F.sort_array(parameters), "&"), r"(?s)^(?=.)", "?"
    )
    return F.when(
        host != "",
        F.concat(origin, _remove_dot_segments(_normalize_escapes(path)), sorted_query),
    )


def _normalize_escapes(component: Column) -> Column:
    """Decode percent-encoded unreserved characters and upper-case the remaining escapes."""

    def normalize_escape(chunk: Column) -> Column:
        hex_code = F.substring(chunk, 2, 2)
        rest = F.substr(chunk, F.lit(4))
        return (
            F.when(
                chunk.rlike(_UNRESERVED_ESCAPE),
                F.concat(F.unhex(hex_code).cast("string"), rest),
            )
            .when(
                chunk.rlike(r"^%\p{XDigit}{2}"),
                F.concat(F.lit("%"), F.upper(hex_code), rest),
            )
            .otherwise(chunk)
        )

    return F.array_join(F.transform(F.split(component, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, "/[^/]*$", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    terminated_path = F.regexp_replace(path, r"(/\.\.?)$", "$1/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), resolve_segment
    )
