"""Column expressions for room URLs and delivery group names."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nullif, regexp_extract

# Room directory URL path, delivery group name prefix, and the characters allowed in a slug.
DIRECTORY_PATH = "/rooms/"
GROUP_PREFIX = "chat_"
SLUG_CHARACTER = "[A-Za-z0-9_-]"


def room_url(slug: Column | str) -> Column:
    """Build the URL path of a room page."""
    return concat(lit(DIRECTORY_PATH), slug, lit("/"))


def extract_room_slug(path: Column | str) -> Column:
    """Extract the slug from a room page path, or return null for any other path."""
    slug = regexp_extract(path, rf"\A{DIRECTORY_PATH}({SLUG_CHARACTER}++)/\z", 1)
    return nullif(slug, lit(""))


def group_name(url_room: Column | str) -> Column:
    """Return the delivery group name for the room in a WebSocket URL."""
    return concat(lit(GROUP_PREFIX), url_room)
