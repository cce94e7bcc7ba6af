"""Column expressions for parsing URLs."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common multi-label public suffixes. Pass the full Public Suffix List when accuracy matters.
COMPOUND_SUFFIXES = (
    *(
        "ac.jp",
        "ac.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.ar",
        "com.au",
    ),
    *(
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "edu.au",
        "gov.uk",
        "net.au",
        "org.au",
        "org.uk",
    ),
)

_MAX_SUFFIX_LABELS = 4


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host after the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host up to ``?`` or ``#``; empty if there is no host."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def domain_levels(
    host: Column | str, compound_suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> dict[str, Column]:
    """Return the host's public ``suffix`` and registered ``domain``, ignoring any userinfo or port.

    For an IP address or a single-label host, the domain is the host itself and the suffix is empty.
    """
    hostname = F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?\z", "")
    has_no_suffix = ~hostname.contains(".") | hostname.rlike(r"^[0-9.]+\z|^\[")
    num_labels = F.lit(1)
    for count in range(2, _MAX_SUFFIX_LABELS + 1):
        if suffixes := sorted(
            suffix for suffix in compound_suffixes if suffix.count(".") + 1 == count
        ):
            num_labels = F.when(
                F.substring_index(hostname, ".", -count).isin(suffixes), count
            ).otherwise(num_labels)
    return {
        "suffix": F.when(has_no_suffix, "").otherwise(
            F.call_function("substring_index", hostname, F.lit("."), -num_labels)
        ),
        "domain": F.when(has_no_suffix, hostname).otherwise(
            F.call_function("substring_index", hostname, F.lit("."), -num_labels - 1)
        ),
    }
