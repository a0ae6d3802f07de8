"""URL normalization and sort keys for web archives."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    trim,
    when,
)

from transitloom.llm.expressions import let, null_to_empty

# Skips the scheme and user info, then captures host, port, path and query. Matches any string.
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?"
    r"(\[[^\]]*+\]|[^/?#:]*+)(:[0-9]++)?([^?#]*+)\??([^#]*+)"
)


def target_uri(url: Column | str) -> Column:
    """Sanitize a URL for a header: remove control characters, trim, and encode spaces as `%20`."""
    return replace(trim(regexp_replace(url, r"\p{Cntrl}", "")), lit(" "), lit("%20"))


def url_key(url: Column | str) -> Column:
    """Build a SURT-style key with the host reversed, so a site and its subdomains sort together.

    `https://www.Example.com:443/A?y=2&x=1#top` becomes `com,example)/a?x=1&y=2`. Case, scheme,
    user info, `www`, default ports, query parameter order and the fragment are ignored. A null URL
    becomes `)/`.
    """

    def build_key(lower_url: Column) -> Column:
        host, port, path, query = (
            regexp_extract(lower_url, _URL_PATTERN, n) for n in range(1, 5)
        )
        host_labels = split(regexp_replace(host, r"^www[0-9]*\.|\.$", ""), r"\.")
        sorted_query = array_join(sort_array(split(query, "&")), "&")
        return concat_ws(
            "",
            array_join(reverse(host_labels), ","),
            when(~port.isin(":80", ":443"), port),
            lit(")"),
            coalesce(nullif(path, lit("")), lit("/")),
            when(query != "", concat(lit("?"), sorted_query)),
        )

    return let(lower(target_uri(null_to_empty(url))), build_key)
