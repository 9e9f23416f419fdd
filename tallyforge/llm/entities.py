"""PII definitions: regex patterns (Java syntax), given-name lists and surrogate alphabets."""

from __future__ import annotations

import unicodedata
from functools import cache
from itertools import groupby

# Common given names by script and gender. A name's surrogate is drawn from the same list.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elizabeth Emily Emma Fatima "
        "Giulia Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lucía Margaret Maria Marie "
        "María Mary Monika Nancy Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Ahmed Andreas Andrew Anthony Antonio Bob Carlos Charles Christopher Daniel David François George Giovanni "
        "Hans Jacques James Javier John Joseph José Juan Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas "
        "Pablo Paul Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αγγελική Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}
# Suffixes for synthetic names once a list is exhausted, in the same order as GIVEN_NAMES.
GIVEN_NAME_ENDINGS = ("a", "o", "а", "ий", "α", "ος")
# Honorifics identify the following words as a name and are not replaced.
GENDERED_TITLES = {
    "female": "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta".split(),
    "male": "Herr Monsieur Mr Señor Sr".split(),
}
TITLES = [*GENDERED_TITLES["female"], *GENDERED_TITLES["male"], "Dr", "Prof"]
# Context cues: two capitalised words count as a name after WORDS_BEFORE_NAMES or before VERBS_AFTER_NAMES.
WORDS_BEFORE_NAMES = (
    "asked, author, called, contact, dear, hello, hi, met, name is, named, regards, signed by, sincerely, thanks, "
    "told, written by, heiße, heißt, liebe, lieber, appelle, cher, chère, estimada, estimado, llama, llamo"
).split(", ")
VERBS_AFTER_NAMES = (
    "asked, called, died, met, replied, said, says, signed, told, was born, writes, wrote, "
    "sagte, schrieb, traf, a déclaré, a dit, a écrit, dijo, escribió, nació"
).split(", ")
# Words that are capitalised only because they start a sentence.
SENTENCE_OPENERS = (
    "After An And As At Before But Dear For From If In Later Meanwhile Now On Once Since So That The Then These This "
    "Today What When Where While Yesterday Als Dann Das Der Die Und Alors Et La Le Les Puis Cuando El Los Luego Pero"
).split()
# Surname suffixes that indicate gender and are therefore preserved.
GENDERED_ENDINGS = "ova eva ov ev ska ski ова ева ина ская ов ев ин ский ος ός ης ής ας άς ου ού".split()
# Characters are substituted within the same group, so surrogates keep their script and stay pronounceable.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëíîïóôöùúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
HEX_ALPHABETS = ("0123456789", "abcdef")
LEAST_ALPHABET, LAST_LETTER = 16, 0x323AF

# Thai, Lao, kana, Han and Hangul, where a word can be adjacent to a number or address with no whitespace.
UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af"
SPACED_SCRIPT_CLASS = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]"
WORD_START = f"(?<!{SPACED_SCRIPT_CLASS})"
WORD_END = f"(?!{SPACED_SCRIPT_CLASS})"
# No mention starts at or inside a plain lowercase word. Checking this first skips the other patterns for most text.
MENTION_START = f"(?<![a-z])(?![a-z]++[.,]? [^=:]){WORD_START}"
HEXTET = "[0-9A-Fa-f]{1,4}"
# International calling codes have one to three digits.
CALLING_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# Well-known access key prefixes, which identify the key type and are preserved.
KEY_PREFIX = r"(?:AKIA|ASIA|gh[opsu]_|sk-|sk_live_|xox[abp]-)"
SECRET_LABEL = r"""(?i:api[_-]?key|passw(?:or)?d|secret|token)["']? ?[=:] ?["']?"""

# Order matters: the first matching entity type takes precedence. No pattern has a capturing group.
PATTERNS = {
    "email": (
        rf"(?=[^\s@]{{1,64}}+@)(?:{SPACED_SCRIPT_CLASS}[{SPACED_SCRIPT_CLASS}._%+-]{{0,63}}+|[{UNSPACED_SCRIPT_RANGES}]{{1,16}}+[\d._-]*+)"
        rf"@(?:[\p{{L}}\p{{M}}\p{{N}}-]{{1,63}}\.){{1,8}}(?:[{SPACED_SCRIPT_CLASS}&&\P{{N}}]{{2,24}}|[{UNSPACED_SCRIPT_RANGES}]{{2,3}})"
    ),
    "secret": rf"{KEY_PREFIX}[A-Za-z0-9_-]{{16,}}+|{SECRET_LABEL}(?=[A-Za-z_/+-]{{0,64}}\d)[A-Za-z0-9_/+-]{{8,}}+",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "ip": rf"(?=\d)(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"[0-9A-Fa-f]{{4}}(?:(?::{HEXTET}){{7}}|(?::{HEXTET}){{0,5}}:(?::{HEXTET}){{1,6}})",
    "card": r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?=[+(\d])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){8,13})",
}
STRUCTURED_PII_PATTERN = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())

NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
UPPERCASE_WORD = r"\p{Lu}{2,}+(?:-\p{Lu}{2,}+)?"
_GIVEN = (
    "(?:" + "|".join(name for names in GIVEN_NAMES.values() for name in names) + ")"
)
_TITLE = "(?:" + "|".join(TITLES) + r")\.?"
_INITIAL = r"(?:\p{Lu}\. )?"
_FULL_NAME = f"(?!(?:{'|'.join(SENTENCE_OPENERS)}) ){NAME_WORD} {_INITIAL}{NAME_WORD}"
_NAME_FORMS = (
    f"(?:{_TITLE} ){{1,3}}{NAME_WORD}(?: {_INITIAL}{NAME_WORD})?",
    f"(?:{_GIVEN} ){{1,3}}{_INITIAL}{NAME_WORD}",
    f"(?:{_GIVEN.upper()} ){{1,3}}{_INITIAL}{UPPERCASE_WORD}",
    rf"(?={_FULL_NAME})(?<=\b(?iu:{'|'.join(WORDS_BEFORE_NAMES)})[,:]?\s){_FULL_NAME}",
    f"{_FULL_NAME}(?= (?:{'|'.join(VERBS_AFTER_NAMES)}){WORD_END})",
)
PERSON = rf"(?=\p{{Lu}}[\p{{L}}'’-]++\.? \p{{Lu}})(?:{'|'.join(_NAME_FORMS)})"


def titled_given_name(gender: str) -> str:
    """Build a regex that captures the given name of a full name preceded by an honorific for ``gender``."""
    title_pattern = "|".join(GENDERED_TITLES[gender])
    return rf"{WORD_START}(?:{title_pattern})\.? (?:{_TITLE} )*+({NAME_WORD}) {_INITIAL}{NAME_WORD}"


@cache
def script_alphabets() -> list[dict[str, int]]:
    """Map each code point range, from ``start``, to a surrogate alphabet of ``size`` letters beginning at ``first``.

    A letter's alphabet is the contiguous run of lowercase or caseless letters that contains it. Short runs fall back to
    the first long run of the same script. The script is inferred from the first word of the letter's Unicode name.
    """

    def get_script(code_point: int) -> str | None:
        is_letter = unicodedata.category(chr(code_point)) in ("Ll", "Lo")
        return (
            unicodedata.name(chr(code_point), "unnamed").split()[0]
            if is_letter
            else None
        )

    runs = [
        (script, list(codes))
        for script, codes in groupby(range(LAST_LETTER + 1), get_script)
        if script
    ]
    default_alphabets = dict(
        sorted(reversed(runs), key=lambda run: min(len(run[1]), LEAST_ALPHABET))
    )

    def select_alphabet(run: tuple[str, list[int]]) -> tuple[int, int]:
        letters = run[1] if len(run[1]) >= LEAST_ALPHABET else default_alphabets[run[0]]
        letters = letters if len(letters) > 1 else default_alphabets["LATIN"]
        return letters[0], len(letters)

    grouped_runs = groupby(runs, select_alphabet)
    return [
        {"start": next(group)[1][0], "first": first, "size": size}
        for (first, size), group in grouped_runs
    ]
