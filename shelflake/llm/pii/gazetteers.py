"""Gazetteers and context keywords used as evidence for or against PII."""

# Common given names in English, French, German and Spanish, plus a few from other languages.
GIVEN_NAMES = """
Adam Ahmed Alan Alex Alexander Ali Alice Amanda Amy Ana Andrea Andreas Andrew Angela Anna Anne Anthony Antonio
Barbara Ben Benjamin Bob Brian Carlos Carmen Carol Catherine Charles Charlotte Chris Christian Christopher Claire
Daniel David Diana Diego Edward Elena Elizabeth Emily Emma Eric Eva Fatima Francisco Frank George Grace Hannah Hans
Helen Henry Isabel Ivan Jack Jacques James Jane Jason Javier Jean Jennifer Jessica John Jorge Jose José Joseph Juan
Julia Karen Kevin Klaus Laura Linda Lisa Louis Lucas Lucia Luis Manuel Margaret Maria María Marie Mark Martin Mary
Matthew Michael Michel Michelle Miguel Mohammed Nancy Nicolas Noah Olga Oliver Olivia Omar Pablo Patricia Patrick
Paul Pedro Peter Pierre Priya Rachel Rebecca Richard Robert Sandra Sara Sarah Sofia Sophie Stefan Stephen Steven
Susan Thomas Tom Ursula Victor Wei William Wolfgang Yuki
""".split()

FAMILY_NAMES = """
Anderson Becker Bernard Brown Chen Clark Davis Dubois Dupont Durand Fernandez Fischer Garcia García Gonzalez Harris
Hernandez Jackson Johnson Jones Khan Kim Kumar Lee Lewis Lopez Martin Martinez Meyer Miller Moore Moreau Müller
Nguyen Patel Perez Robinson Rodriguez Rossi Sanchez Schmidt Schneider Silva Singh Smith Tanaka Taylor Thompson
Wagner Walker Wang Weber White Williams Wilson Zhang
""".split()

TITLES = "Mr Mrs Ms Miss Dr Prof Sir Herr Frau Mme Madame Monsieur Señor Señora Sr Sra".split()

# Capitalised words that indicate a location, organisation or weekday rather than a person.
NON_PERSON_WORDS = """
Agency Association Avenue Bank Center Centre City College Commons Company Corp Council County Court Department
Foundation Group Hospital Hotel Inc Institute Island Lake License Limited Ltd Museum National New Office Park Public
Republic Reserved Rights River Road School Society State States Street The United University
Monday Tuesday Wednesday Thursday Friday Saturday Sunday
""".split()

STREET_TYPES = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Ln Drive Court Place Square Terrace Way".split()

TOP_LEVEL_DOMAINS = "com org net edu gov info biz io co eu us uk de fr es it nl ch at ca au jp cn in br ru".split()

# API key and token prefixes of well-known services.
KEY_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
)

SECRET_NAMES = "password passwd pwd passphrase secret token apikey api_key api-key access_key private_key".split()

PLACEHOLDERS = (
    "changeme example placeholder redacted your none null undefined required".split()
)

# Context keywords that typically precede each kind of PII.
CUES = {
    "email": "email e-mail mail contact write reach courriel correo",
    "ip": "ip ipv4 ipv6 address host client server login",
    "card": "card visa mastercard amex credit debit cc karte kreditkarte carte tarjeta",
    "phone": "phone telephone tel call mobile cell fax reach contact telefon téléphone teléfono",
    "secret": " ".join([*SECRET_NAMES, "key", "bearer"]),
    "iban": "iban account bank transfer konto compte cuenta",
    "ssn": "ssn social security",
    "birth_date": "born birth birthday birthdate dob geboren naissance nacimiento",
    "address": "address lives live living resides ship deliver adresse dirección",
    "name": " ".join(
        [*TITLES, "name named dear signed regards sincerely contact patient"]
    ),
}

# Ambiguous name cues, as likely to precede a location or organisation as a person.
BODY_CUES = "contact named".split()

# Context keywords that precede a non-personal identifier, such as an order or serial number.
NEGATIVE_CUES = "order invoice tracking serial isbn sku part model version release build ticket ref reference".split()
