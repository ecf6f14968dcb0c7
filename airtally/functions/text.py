"""SQL expressions for normalising names, parsing timestamps and numbers, and formatting decimals."""

_NORMALISED_NAME_PATTERN = r"r'\A[A-Z][a-z]*+(?: [A-Z][a-z]*+)*+\z'"
_WHITESPACE_PATTERN = r"r'(?U)\s+'"
_UNCASED_CHAR_PATTERN = r"r'[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]'"
_TIMESTAMP_PATTERN = (
    r"r'\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?\z'"
)
_NON_NUMERIC_CHAR_PATTERN = "'[^0-9.eE +-]'"


def normalise_name(text: str) -> str:
    """Trim a name, collapse its whitespace and convert it to title case. Blank names become null.

    A letter is capitalised unless it follows a cased letter, so ``navi-mumbai`` becomes ``Navi-Mumbai``.
    ``initcap`` only splits words on spaces, so a tab and a space are temporarily inserted after each
    uncased character. The pair is safe to remove because collapsing whitespace leaves no other tabs.
    """
    collapsed = f"trim(regexp_replace({text}, {_WHITESPACE_PATTERN}, ' '))"
    title_cased = rf"replace(initcap(regexp_replace({collapsed}, {_UNCASED_CHAR_PATTERN}, '$0\t ')), '\t ', '')"
    return f"CASE WHEN {text} RLIKE {_NORMALISED_NAME_PATTERN} THEN {text} WHEN {collapsed} <> '' THEN {title_cased} END"


def normalise_header(text: str) -> str:
    """Trim and lowercase a column header, replacing each space with an underscore."""
    stripped = rf"regexp_replace({text}, r'(?U)\A\s+|(?<!\s)\s++\z', '')"
    return f"replace(lower({stripped}), ' ', '_')"


def parse_timestamp(text: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm`` with optional ``T``, seconds and fraction. Invalid input becomes null.

    The format is validated first because a plain cast accepts a year alone and discards zone offsets.
    """
    return f"IF({text} RLIKE {_TIMESTAMP_PATTERN}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def parse_number(text: str) -> str:
    """Parse a finite decimal as a double, or null if invalid. A plain cast would accept ``1d`` and ``NaN``."""
    return finite_or_null(
        f"IF({text} RLIKE {_NON_NUMERIC_CHAR_PATTERN}, NULL, try_cast({text} AS DOUBLE))"
    )


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null.

    Modulo infinity yields either the number itself or NaN, so the argument is evaluated only once.
    """
    return f"nanvl({number} % double('inf'), NULL)"


def format_plain_decimal(number: str) -> str:
    """Format a double as the shortest decimal string that round-trips, without scientific notation."""
    candidates = [
        f"format_string('%.{precision}e', {number})" for precision in (14, 15, 16)
    ]
    scientific = (
        f"filter(array({', '.join(candidates)}), text -> double(text) = {number})[0]"
    )
    sign = "IF(startswith(text, '-'), '-', '')"
    exponent = "int(substring_index(text, 'e', -1))"
    digits = (
        f"concat(repeat('0', -{exponent}), translate(substring_index(text, 'e', 1), '-.', ''),"
        f" repeat('0', {exponent}))"
    )
    with_decimal_point = (
        f"overlay({digits} PLACING '.' FROM greatest({exponent}, 0) + 2 FOR 0)"
    )
    trimmed = rf"regexp_replace({with_decimal_point}, r'(?<=\d)0+\z', '')"
    return f"transform(array({scientific}), text -> concat({sign}, {trimmed}))[0]"
