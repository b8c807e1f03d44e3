"""Invented lines with and without personal data, from which its recognition is learned.

No value is real: each is filled at random into a format. In formats, ``#`` is a digit, ``~``
a letter or digit, ``^`` a capital or digit, ``%`` a hexadecimal digit and ``&`` a made-up word.
"""

from __future__ import annotations

import random
import string

PLAIN = ("", "& ", "& & & ", "&, & ", "&. ", "& | ", "(& & ")
CALLS = ("phone: ", "Phone ", "tel. ", "Tel: ", "call ", "call us at ", "mobile: ", "fax ", "cell ",
         "WhatsApp ", "teléfono: ", "móvil ", "llame al ", "Telefon: ", "Handy ", "appelez le ")
NUMBERS = ("order ", "order no. ", "invoice ", "ISBN ", "id ", "ref. ", "serial ", "part ", "total ",
           *PLAIN)
NAMES = ("password", "passwd", "pwd", "token", "secret", "api_key", "API_KEY", "apikey", "access_key",
         "client_secret", "DB_PASSWORD", "auth_token", "passphrase")
# Kind, contexts before, and formats of personal data.
PERSONAL = (
    ("phone", PLAIN + CALLS, (
        "(###) ###-####", "###-###-####", "### ### ####", "###.###.####", "1-###-###-####",
        "0### ######", "0## ########", "0### / ######", "0###/#######", "0# ## ## ## ##",
        "00## ## #######", "00## ### ### ###", "+##/###/######", "(0##) ### ####")),
    ("phone", CALLS, ("##########", "#########", "###-####", "### ####", "### ## ## ##",
                      "0##########", "## ## ## ## ##")),
    ("email", PLAIN, ("& (at) &.com", "&.& [at] &.org", "& [at] & [dot] de", "&(at)&(dot)net",
                      "&.mü&@&.de", "é&@&.fr", "&@ñ&.es", "& @ &.com")),
    ("ip", PLAIN, ("2001:db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%", "2001:db8::%%%%", "fe80::%%%%:%%%%:%%%%:%%%%",
                   "2a02:%%%:%%%%::1")),
    ("card", PLAIN, ("####.####.####.####", "#### / #### / #### / ####", "####  ####  ####  ####",
                     "####_####_####_####", "####.######.#####")),
    ("secret", PLAIN, (
        "sk-" + "~" * 40, "sk_live_" + "~" * 24, "AKIA" + "^" * 16, "ghp_" + "~" * 36,
        "xoxb-" + "#" * 12 + "-" + "~" * 24, "AIza" + "~" * 35,
        "eyJ~~~~~~~~~~~~~~~.eyJ~~~~~~~~~~~~~~~~~~~~.~~~~~~~~~~~~~~~~~~~~~", "Bearer " + "~" * 32)),
)
SECRETS = ("~~~~~~~~~~", "~" * 20, "~" * 40, "%" * 32, "~~~~~-~~~~~-~~~~~", "&!&", "&&&", "&-&-&-&",
           "Aa&Bb&", "&_&#", "~" * 250)
# The same without personal data.
OTHER = (
    (NUMBERS, (
        "##########", "############", "20##-0#-1#", "20##-0#-1# 1#", "20##0#1######", "0#.1#.20## 1#",
        "978-#-##-######-#", "#### - ####", "1 2 3 4 5 6 7 8 9", "## ## ## ## ## ## ##", "#.########",
        "#.###.###.###", "### ### ### ###", "#### #### ####", "##.##.##.##", "1##.1##.##.##", "4##.5##.7##.9##",
        "####-####-####-####", "####.####.####.####", "#### / #### / #### / ####",
        "####  ####  ####  ####", "###-##-##-##-##")),
    (PLAIN, ("1#:3#:4#", "1#:3#:4#:##", "%%:%%:%%:%%:%%:%%", "::::", "#:#:#", "add::face",
             "& (at) &.&", "& [at] &. &", "& @ &.&", "& @ &.T", "Bearer &&&&&&", "sk-&-&-&-&-&-&")),
)
NO_SECRETS = (
    "secret: &&&&", "The secret: &&&& & &", "token: &&&&&", "password: required", "password = None_given",
    "password = get_&(&)", "token = &.&.&", "token = self.&_&", "secret = os.environ['&']", "token: Optional[str]",
    'password = "your password"', 'password = "changeme"', "api_key = YOUR_API_KEY", 'token = "<&&&&>"',
    "password: ********", 'secret: "& & & & &"', 'secret = "& & & &"', "token = ${&_&}", 'token = "example_&"',
    "password=xxxxxxxxxx", "secret: &&&&.", "pwd: /&/&/&",
)


def with_check_digit(number: str, right: bool) -> str:
    """A card number whose last digit is the right check digit, or the one after it."""
    digits = [int(c) for c in number if c.isdigit()][-2::-1]
    total = sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits))
    return number[:-1] + str((-total + (not right)) % 10)


def planted_lines(copies: int = 12, seed: int = 1) -> list[tuple[str, str | None, bool]]:
    """Lines, the kind of personal data in each or None, and whether to hold it out."""
    chance = random.Random(seed)
    sets = {"#": string.digits, "~": string.ascii_letters + string.digits,
            "^": string.ascii_uppercase + string.digits, "%": "0123456789abcdef"}

    def filled(form: str) -> str:
        return "".join(
            chance.choice(sets[c]) if c in sets else
            "".join(chance.choices("aeiourstnlmdhcgb", k=chance.randint(2, 7))) if c == "&" else c
            for c in form)

    forms = [(kind, before, form) for kind, before, many in PERSONAL for form in many]
    forms += [(None, before, form) for before, many in OTHER for form in many]
    forms += [(None, PLAIN, form) for form in NO_SECRETS]
    for value in SECRETS:
        forms += [("secret", PLAIN, chance.choice(NAMES) + form.replace("V", value)) for form in (
            '="V"', " = 'V'", ': "V"', "=V", '": "V"')]
        if "~" in value or "%" in value:
            forms += [("secret", PLAIN, chance.choice(NAMES) + form + value) for form in (": ", " = ")]
    lines = []
    for kind, before, form in forms:
        for i in range(copies):
            value = filled(form)
            if form.count("#") >= 15:
                value = with_check_digit(value, kind == "card")
            text = filled(chance.choice(before)) + value
            lines.append((text + filled(chance.choice(("", " &", " & &.", ", &", ".", "\n&"))), kind,
                          i % 3 == 2))
    return lines
