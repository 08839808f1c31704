"""Word lists for detecting personal names and generating synthetic ones."""

from typing import NamedTuple


class Script(NamedTuple):
    """Common given names in one script, and the letters used to generate synthetic words."""

    female: str
    male: str
    consonants: str
    vowels: str


# Keyed by the Unicode name of the script.
SCRIPTS = {
    "Latin": Script(
        "Alice Amina Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah "
        "Ingrid Isabel Jane Jennifer Julia Laura Linda Lucía Maria María Marie Mary Olivia Priya "
        "Sarah Sofia Susan",
        "Ahmed Antoine Carlos Daniel David Diego Felix George Hans Hugo Jacques James Javier John "
        "José Juan Klaus Luis Lukas Michael Miguel Mohammed Omar Paul Peter Pierre Rahul Robert "
        "Thomas William",
        "bcdfghjklmnprstvz",
        "aeiou",
    ),
    "Cyrillic": Script(
        "Анна Дарья Екатерина Елена Ирина Мария Наталья Оксана Ольга Светлана Татьяна Юлия",
        "Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Олег Павел Сергей",
        "бвгдзклмнпрстфх",
        "аеиоу",
    ),
    "Greek": Script(
        "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
        "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος Χρήστος",
        "βγδζθκλμνπρτφχ",
        "αειου",
    ),
}

# Honorifics, grouped by the gender they indicate.
FEMALE_TITLES = "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta"
MALE_TITLES = "Herr Monsieur Mr Señor Sr"
NEUTRAL_TITLES = "Dr Mx Prof"

# English street name suffixes.
STREET_TYPES = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St"

# Maps each feminine family name suffix to its masculine form.
FEMININE_SUFFIXES = {
    "ова": "ов",
    "ева": "ев",
    "ина": "ин",
    "ская": "ский",
    "οπούλου": "όπουλος",
    "άκη": "άκης",
    "ίδου": "ίδης",
}
