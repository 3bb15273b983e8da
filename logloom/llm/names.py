"""Names and titles by script and gender, used to detect person names and generate surrogates."""

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"

# Common given names.
GIVEN_NAMES = {
    ("Latin", FEMALE): (
        "Alice Amelia Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Fatima Gabriela Isabel Jane "
        "Jennifer Jessica Julia Katharina Laura Linda Lucía Margaret Maria María Marie Mary Monika Nathalie Olivia "
        "Patricia Priya Sabine Sarah Sophie Susan Ursula"
    ).split(),
    ("Latin", MALE): (
        "Ahmed Alejandro Andrew Antonio Carlos Charles Daniel David Francisco François George Jacques James Javier "
        "John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Nicolas Paul Peter Philippe Pierre "
        "Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        FEMALE,
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", FEMALE): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        MALE,
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος".split(),
}

# Regex patterns for honorifics.
TITLES = {
    FEMALE: r"Mrs\.?|Ms\.?|Miss|Frau|Madame|Mme|Mlle|Señora|Sra\.|[Гг]-жа|[Гг]оспожа|[Κκ]υρία",
    MALE: r"Mr\.?|Herrn?|Monsieur|Señor|Sr\.|[Гг]-н|[Гг]осподин|[Κκ]ύριος",
    UNKNOWN: r"Dr\.?|Prof\.?",
}

# Vowels and consonants used to generate synthetic words.
ALPHABETS = {
    "Latin": ("aeiou", "bcdfghklmnprstvz"),
    "Cyrillic": ("аеиоу", "бвгдзклмнпрст"),
    "Greek": ("αειο", "βγδζκλμνπρστ"),
}

# Family name suffixes, which are gendered in Russian and Greek.
FAMILY_ENDINGS = {
    ("Latin", FEMALE): "ley man ner son ton".split(),
    ("Latin", MALE): "ley man ner son ton".split(),
    ("Cyrillic", FEMALE): "кина лова нова рева".split(),
    ("Cyrillic", MALE): "кин лов нов рев".split(),
    ("Greek", FEMALE): "δάκη λίδου πούλου".split(),
    ("Greek", MALE): "δάκης λίδης πουλος".split(),
}
