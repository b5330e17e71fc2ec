"""Short link expansion, URL parsing and URL cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postveil.functions.strings import ascii_lower

LINK = "struct<url:string,expanded_url:string>"

# Matches a URL in text, excluding trailing punctuation. Does not match bare domains.
URL_PATTERN = r'(?i:https?://|(?<!\w)www\.)[^\s"]*[^\s".,;:!?)]'

# TLDs recognized in bare domains. Those that are also file extensions, such as md or py, are excluded.
_TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|int|mil|info|biz|app|dev|shop|blog|news|online|site|xyz|example|test"
    "|ai|ar|at|au|be|br|ca|cc|ch|cl|cn|co|cz|de|dk|es|eu|fi|fm|fr|gg|gr|hk|hu|id|ie|il|in|io|ir|it|jp|kr|ly|me|mx"
    "|nl|no|nz|ph|pk|pl|pt|ro|ru|se|sg|tr|tv|tw|ua|uk|us|vn|za"
)
_BARE_DOMAIN = (
    rf"(?<![\w@.%+-])(?:[A-Za-z0-9-]{{1,63}}+\.){{1,8}}(?:{_TOP_LEVEL_DOMAINS}|{_TOP_LEVEL_DOMAINS.upper()})(?![\w@-])"
    r'(?:/(?:[^\s"]*[^\s".,;:!?)])?)?'
)
URL_OR_DOMAIN = f"{URL_PATTERN}|{_BARE_DOMAIN}"

# Cleaned URL format: a label followed by the five components, separated by single spaces.
URL_COMPONENTS = ("netloc", "url_path", "params", "query", "fragment")
CLEANED_URL_TEMPLATE = "cleaned_url: $1 $2 $3 $4 $5"


def _components_pattern(excluded_chars: str) -> str:
    """Build a regex with one capture group per URL component; no group matches any of ``excluded_chars``."""
    allowed_char = f"[^{excluded_chars}]" if excluded_chars else "(?s:.)"
    return (
        "(?:[A-Za-z][A-Za-z0-9+.-]*:)?"
        f"(?://([^/?#{excluded_chars}]*))?"
        f"((?:[^?#{excluded_chars}]*/)?[^/;?#{excluded_chars}]*)"
        f"(?:;([^?#{excluded_chars}]*))?"
        f"(?:[?]([^#{excluded_chars}]*))?"
        f"(?:#({allowed_char}*))?"
    )


_WHOLE_URL = r"\A" + _components_pattern("")
_URL_START = f"(?=[hHwW])(?={URL_PATTERN})"
_URL_IN_TEXT = _URL_START + _components_pattern(r'\s"') + "(?<![.,;:!?)])"
# Group 1 captures the text between the URL and the next space, which marks where the components end.
_URL_OR_DOMAIN_IN_TEXT = (
    rf'(?=(?:{URL_OR_DOMAIN})([^\s"]*+))'
    + _components_pattern(r'\s"')
    + r'(?=\1(?![^\s"]))'
)


def expand_links(text: Column, links: Column) -> Column:
    """Replace each short link in ``text`` with its expanded URL, so detection can scan the full URL.

    Replacements are applied sequentially, each to the previous result. Incomplete links are skipped.
    """

    def expand_link(acc: Column, link: Column) -> Column:
        return F.coalesce(F.replace(acc, link["url"], link["expanded_url"]), acc)

    return F.aggregate(F.coalesce(links, F.array()), text, expand_link)


def url_component(url: Column, component: str) -> Column:
    """Extract one of ``URL_COMPONENTS`` verbatim, or an empty string if absent. Malformed URLs never raise."""
    return F.regexp_extract(url, _WHOLE_URL, URL_COMPONENTS.index(component) + 1)


def url_host(url: Column) -> Column:
    """Return the network location without user info or port, with ASCII letters lowercased."""
    host = F.regexp_replace(url_component(url, "netloc"), r"(?s)\A.*@|:[0-9]+\z", "")
    return ascii_lower(host)


def clean_url(url: Column) -> Column:
    """Convert a URL to the cleaned format: its components without the scheme."""
    return F.regexp_replace(url, _WHOLE_URL, CLEANED_URL_TEMPLATE)


def clean_urls(text: Column) -> Column:
    """Convert every URL in ``text`` to the cleaned format."""
    return F.regexp_replace(text, _URL_IN_TEXT, CLEANED_URL_TEMPLATE)


def clean_urls_and_domains(text: Column) -> Column:
    """Like ``clean_urls``, but also clean bare domains, which are parsed as paths because they have no scheme."""
    return F.regexp_replace(text, _URL_OR_DOMAIN_IN_TEXT, "cleaned_url: $2 $3 $4 $5 $6")


def hide_urls(text: Column) -> Column:
    """Replace every URL in ``text`` with ``<URL>``."""
    return F.regexp_replace(text, _URL_IN_TEXT, "<URL>")


def decode_printable(url: Column) -> Column:
    """Decode percent-encoded printable ASCII (%20 to %7E) in a single pass, leaving everything else unchanged."""
    escaped_url = F.regexp_replace(url, "%(?![2-6][0-9A-Fa-f]|7[0-9A-Ea-e])", "%25")
    return F.url_decode(F.replace(escaped_url, F.lit("+"), F.lit("%2B")))
