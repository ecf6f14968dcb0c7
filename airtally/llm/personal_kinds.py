"""Candidate patterns and labeling rules for each kind of personal data (PII).

Conditions are Spark SQL on a candidate's text, ``span.value``. A null result means the labeler
abstains. Patterns are possessive and match only from the start of a character run, so a long run
neither overflows the JVM stack nor takes quadratic time.
"""

from dataclasses import dataclass

from airtally.functions.sql import let, literal

LABELERS = ("validator", "regex", "gazetteer", "cue", "impersonal_cue")
ABSTAIN = "CAST(NULL AS BOOLEAN)"

# Gazetteers, as regex alternations.
GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andreas|Anna|Antonio|Barbara|Camille|Carlos|Carmen|Charles|Claire|Daniel|David"
    "|Elena|Elizabeth|Emily|Emma|Fatima|Hans|Isabel|James|Jane|Javier|Jean|Jennifer|John|José|Joseph"
    "|Juan|Julia|Jürgen|Karen|Klaus|Laura|Linda|Lucas|Luis|Maria|María|Marie|Mary|Michael|Michel"
    "|Mohammed|Monika|Nathalie|Olivia|Patricia|Paul|Peter|Pierre|Priya|Rahul|Richard|Robert|Sarah"
    "|Sophie|Stefan|Susan|Thomas|Ursula|Wei|William|Wolfgang"
)
PLACE_WORDS = "Airport|Avenue|Bank|City|College|Company|Hospital|Hotel|Inc|Ltd|Park|Road|Street|University"
STREET_WORDS = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Way"
)
MAIL_PROVIDERS = "aol|gmail|gmx|hotmail|icloud|mail|outlook|proton|web|yahoo"
CARD_ISSUER_PREFIXES = "2[2-7]|3[04-8]|4|5[1-5]|6011|62|64[4-9]|65"
CALLING_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SE"
NON_ROUTABLE_IP_PREFIXES = (
    r"0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168|255"
)

# Context keywords indicating that the number after them is a non-personal identifier.
IMPERSONAL_CUES = "build|invoice|isbn|item|model|order|part|release|serial|sku|ticket|tracking|version"

_TITLES = "Dr|Frau|Herr|Madame|Miss|Mme|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora|Sr|Sra"
_NAME_PATTERN = r"\p{Lu}\p{Ll}++"
_DIGITS_EXPR = "regexp_replace(span.value, '[^0-9]', '')"


@dataclass(frozen=True)
class PersonalDataKind:
    """Detection rules for one kind of personal data.

    Candidates match ``pattern`` in texts that pass the cheap prefilter ``only_if``. ``valid``,
    ``usual_form`` and ``listed`` are the conditions of the validator, regex and gazetteer labelers,
    and ``cues`` are context keywords for the kind. A valid match of a ``base`` kind is always
    personal data, regardless of the other votes.
    """

    name: str
    pattern: str
    cues: str
    only_if: str = "has_digit"
    valid: str = ABSTAIN
    usual_form: str = ABSTAIN
    listed: str = ABSTAIN
    base: bool = False

    @property
    def opinions(self) -> dict[str, str]:
        """Each labeler's SQL condition. The two context labelers check the text just before a candidate."""
        cue_pattern = rf"(?iU)\b(?:{self.cues})\b"
        impersonal_cue_pattern = (
            rf"(?i)\b(?:{IMPERSONAL_CUES})\W+(?:(?:id|is|no|number)\W+)*\z"
        )
        return {
            "validator": self.valid,
            "regex": self.usual_form,
            "gazetteer": self.listed,
            "cue": _positive_vote_if(f"span.before RLIKE {literal(cue_pattern)}"),
            "impersonal_cue": _negative_vote_if(
                f"span.before RLIKE {literal(impersonal_cue_pattern)}"
            ),
        }


def _value_matches(pattern: str) -> str:
    return f"span.value RLIKE {literal(pattern)}"


def _positive_vote_if(condition: str) -> str:
    return f"IF({condition}, true, NULL)"


def _negative_vote_if(condition: str) -> str:
    return f"IF({condition}, false, NULL)"


def _passes_luhn(min_digits: int, max_digits: int) -> str:
    digit = "int(substring(digits, -place, 1))"
    term = f"IF(place % 2 = 1, {digit}, {digit} * 2 % 10 + {digit} DIV 5)"
    checksum = (
        f"aggregate(sequence(1, length(digits)), 0L, (total, place) -> total + {term})"
    )
    has_valid_length = f"length(digits) BETWEEN {min_digits} AND {max_digits}"
    return let(
        "digits", _DIGITS_EXPR, f"IF({has_valid_length}, {checksum} % 10 = 0, false)"
    )


def _passes_mod_97() -> str:
    rotated = "split(replace(substring(span.value, 5), ' ') || substring(span.value, 1, 4), '')"
    return f"aggregate({rotated}, 0, (rest, symbol) -> int(rest || conv(symbol, 36, 10)) % 97) = 1"


PERSONAL_DATA_KINDS = (
    PersonalDataKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact|correo|courriel|e-?mail|mailto|write",
        only_if="contains(text, '@')",
        valid="true",
        usual_form=_value_matches(r"^[A-Za-z0-9].*\.[A-Za-z]{2,24}$"),
        listed=_positive_vote_if(_value_matches(rf"(?i)@(?:{MAIL_PROVIDERS})\.")),
        base=True,
    ),
    PersonalDataKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address|client|host|ip|login|visitor",
        valid="forall(split(span.value, '[.]'), part -> double(part) <= 255)",
        usual_form=_negative_vote_if(_value_matches(r"(?:^|\.)0[0-9]|[0-9]{4}")),
        listed=_negative_vote_if(_value_matches(rf"^(?:{NON_ROUTABLE_IP_PREFIXES})\.")),
        base=True,
    ),
    PersonalDataKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        cues="amex|card|carte|karte|kreditkarte|mastercard|tarjeta|visa",
        valid=_passes_luhn(16, 19),
        usual_form=f"CASE WHEN {_passes_luhn(13, 19)} THEN {_value_matches('^[0-9]{4}(?:[ -]?[0-9]{3,6}){2,4}$')}"
        " ELSE false END",
        listed=_value_matches(f"^(?:{CARD_ISSUER_PREFIXES})"),
        base=True,
    ),
    PersonalDataKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues="call|fax|mobile|phone|tel|telefon|teléfono|téléphone",
        valid=f"length({_DIGITS_EXPR}) BETWEEN 8 AND 15",
        usual_form=_value_matches(r"^\+[1-9](?:[ ().-]{0,2}[0-9]){7,14}$"),
        listed=_positive_vote_if(_value_matches(rf"^\+(?:{CALLING_CODES})")),
        base=True,
    ),
    PersonalDataKind(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-])(?<![0-9] )"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        cues="call|fax|mobile|phone|tel|telefon|teléfono|téléphone",
        usual_form=_positive_vote_if(
            _value_matches(r"^(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-")
        ),
    ),
    PersonalDataKind(
        "national_id",
        r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        cues="social security|ssn|taxpayer",
        valid=f"NOT {_value_matches('^(?:000|666|9)|-00-|-0000')}",
    ),
    PersonalDataKind(
        "iban",
        r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        cues="account|compte|cuenta|iban|konto",
        valid=_passes_mod_97(),
        listed=_negative_vote_if(f"NOT {_value_matches(f'^(?:{IBAN_COUNTRIES})')}"),
    ),
    PersonalDataKind(
        "birth_date",
        r"(?=[0-9])(?<![\w./-])(?:[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\b",
        cues="birth|birthday|born|dob|geboren|nacimiento|naissance",
    ),
    PersonalDataKind(
        "street_address",
        rf"[0-9](?<![\w.][0-9])[0-9]{{0,4}} (?:{_NAME_PATTERN} ){{1,3}}(?:{STREET_WORDS})\b",
        cues="address|deliver|home|lives|resides|ship",
        listed="true",
    ),
    PersonalDataKind(
        "person",
        rf"\p{{Lu}}(?<!\p{{L}}.)(?:(?<=\b(?:{_TITLES})\.? .)\p{{Ll}}++(?: {_NAME_PATTERN})?"
        rf"|\p{{Ll}}++(?= \p{{Lu}})(?<={GIVEN_NAMES}) {_NAME_PATTERN})",
        cues=f"{_TITLES}|contact|dear|name|patient|regards|signed",
        only_if="true",
        listed=f"CASE WHEN {_value_matches(f' (?:{PLACE_WORDS})$')} THEN false"
        f" WHEN {_value_matches(f'^(?:{GIVEN_NAMES}) ')} THEN true END",
    ),
)
