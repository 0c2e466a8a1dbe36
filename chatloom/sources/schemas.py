"""Schemas of the service's exports and logs. Timestamps are instants with microsecond precision."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampType()


def _schema(optional: tuple[str, ...] = (), **columns: DataType) -> StructType:
    return StructType(
        [StructField(name, dtype, name in optional) for name, dtype in columns.items()]
    )


SCHEMAS = {
    "rooms": _schema(id=ID, name=TEXT, slug=TEXT),
    "users": _schema(
        id=ID,
        username=TEXT,
        is_active=FLAG,
        date_joined=TIME,
        last_login=TIME,
        optional=("last_login",),
    ),
    "messages": _schema(id=ID, room_id=ID, user_id=ID, content=TEXT, date_added=TIME),
    "sessions": _schema(
        session_key=TEXT,
        user_id=ID,
        valid_from=TIME,
        valid_to=TIME,
        optional=("user_id",),
    ),
    "frames": _schema(
        frame_id=ID,
        url_room=TEXT,
        received_at=TIME,
        payload=TEXT,
        channel_id=TEXT,
        logged_at=TIME,
        optional=("payload",),
    ),
    "conn_events": _schema(
        channel_id=TEXT,
        url_room=TEXT,
        action=TEXT,
        ts=TIME,
        session_key=TEXT,
        logged_at=TIME,
        optional=("session_key",),
    ),
    "requests": _schema(
        request_id=ID, session_key=TEXT, ts=TIME, path=TEXT, optional=("session_key",)
    ),
    "signups": _schema(
        signup_id=ID,
        username=TEXT,
        password1=TEXT,
        password2=TEXT,
        submitted_at=TIME,
        optional=("username", "password1", "password2"),
    ),
    "room_changes": _schema(
        change_id=ID,
        id=ID,
        name=TEXT,
        slug=TEXT,
        changed_at=TIME,
        optional=("id", "name", "slug"),
    ),
    "delete_requests": _schema(
        delete_id=ID,
        room_id=ID,
        user_id=ID,
        requested_at=TIME,
        optional=("room_id", "user_id"),
    ),
    "spam_labels": _schema(message_id=ID, is_spam=FLAG, labelled_at=TIME),
    "common_passwords": _schema(word=TEXT),
}

# The three tables of the service's database; the others are logs or side inputs.
STORE_TABLES = ("rooms", "users", "messages")


def get_column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return SCHEMAS[table].fieldNames()
