"""Java regular expressions for the supported kinds of PII and secrets."""

from __future__ import annotations

from typing import NamedTuple

# Common given names by script and gender. A name is replaced with one from the same list.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma
        Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Maria Marie Mary
        Monika Olivia Patricia Petra Priya Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Andreas Antonio Carlos Charles Daniel David François Hans Jacques
        James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Mohammed
        Nicolas Paul Peter Pierre Rahul Richard Robert Stefan Thomas William""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", "female"): "Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
# Honorifics that precede a surname.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Mme Mlle Sr Sra".split()
# Gendered suffixes of Cyrillic and Greek surnames, preserved when a surname is replaced.
SURNAME_ENDINGS = "ов ова ев ева ин ина ский ская ος ου ης ας".split()

_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"

WORD_START = r"(?<![\p{Ll}\p{Lu}\p{N}])"
WORD_END = r"(?![\p{Ll}\p{Lu}\p{N}])"
NAME = rf"{_CAPITALISED}(?:-?{_CAPITALISED})?"


class EntityKind(NamedTuple):
    """An entity pattern: prefix ``lead``, ``value``, suffix ``tail``. Only the value is replaced.

    ``context`` and ``guard`` are lookarounds at the start of the mention and the value
    respectively. They affect detection but not classification: a mention takes the first kind that
    matches it in isolation.
    """

    name: str
    value: str
    lead: str = ""
    tail: str = ""
    context: str = ""
    guard: str = ""

    @property
    def in_text(self) -> str:
        return (
            f"{self.context}(?:{self.lead}){self.guard}(?:{self.value})(?:{self.tail})"
        )

    @property
    def alone(self) -> str:
        return rf"\A({self.lead})({self.value})({self.tail})\z"


ENTITY_KINDS = (
    EntityKind(
        "email",
        rf"{_EMAIL_LOCAL_CHAR}++@[\p{{L}}\p{{N}}-]++(?:\.[\p{{L}}\p{{N}}-]++){{0,8}}",
        tail=r"\.\p{L}{2,}",
        context="(?<![._%+-]|\\p{L})",
    ),
    EntityKind(
        "secret",
        r"[A-Za-z0-9+/_.-]{7,}[A-Za-z0-9]",
        lead=r"""(?i:token|secret|password|api[_-]?key)["']? {0,3}[:=] {0,3}["']?|Bearer """,
        guard=r"(?=[A-Za-z+/_.-]*+\d)",
    ),
    EntityKind("access_key", "[A-Za-z0-9]{16,}+", lead="AKIA|gh[pousr]_|sk_live_"),
    EntityKind(
        "ipv4", rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", context=r"(?=\d)(?<!\d\.)"
    ),
    EntityKind(
        "ipv6",
        f"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
        context=f"(?={_HEXTET}+:)",
    ),
    EntityKind(
        "card",
        r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        context=r"(?=\d)(?<!\d\.)",
    ),
    EntityKind("ssn", r"\d{3}-\d{2}-\d{4}"),
    EntityKind(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
        lead=r"(?:\+?1[ .-]?)?",
        context=r"(?=[\d(+])",
    ),
    EntityKind(
        "phone",
        r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}",
        lead=r"\+(?:\d{1,3}[ .-]|[17]|\d\d)",
    ),
    EntityKind(
        "given_name", _GIVEN_NAME_PATTERN, context=f"(?={_CAPITALISED} {_CAPITALISED})"
    ),
    EntityKind(
        "surname",
        NAME,
        context=rf"(?=\p{{Lu}})(?:(?<=\p{{Ll}} )(?<={WORD_START}(?:{_GIVEN_NAME_PATTERN}) )"
        rf"|(?<=\p{{Lu}}\p{{Ll}}{{1,3}}\.? )(?<={WORD_START}(?:{'|'.join(TITLES)})\.? ))",
    ),
)
