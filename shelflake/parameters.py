"""Parse the date parameters of scheduled jobs, which may be integers or strings."""

from datetime import UTC, date, datetime

from shelflake.errors import InvalidRequestError

DatePart = int | str | None


def build_date_or_today(
    year: DatePart, month: DatePart, day: DatePart, today: date | None = None
) -> date:
    """Build a date, filling each missing or zero part from today's date (UTC)."""
    today = today or datetime.now(UTC).date()
    return _build_date(
        _number(year) or today.year,
        _number(month) or today.month,
        _number(day) or today.day,
    )


def build_optional_date(year: DatePart, month: DatePart, day: DatePart) -> date | None:
    """Build a date from all three parts, or return None if none is set. Blank parts count as unset."""
    parts = [
        number for number in map(_number, (year, month, day)) if number is not None
    ]
    if 0 < len(parts) < 3:
        raise InvalidRequestError(
            "Give year, month and day together, or leave out all three"
        )
    return _build_date(*parts) if parts else None


def _number(part: DatePart) -> int | None:
    if part is None or not str(part).strip():
        return None
    try:
        return int(part)
    except ValueError as error:
        raise InvalidRequestError(f"{part!r} is not a whole number") from error


def _build_date(year: int, month: int, day: int) -> date:
    try:
        return date(year, month, day)
    except ValueError as error:
        raise InvalidRequestError(f"{year}-{month}-{day} is not a date") from error
