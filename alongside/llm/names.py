"""Reference data for detecting personal names and generating surrogates, by script and gender."""

from __future__ import annotations

from dataclasses import dataclass

# Honorifics that mark the following capitalised words as a name.
TITLES = "Mr Mrs Ms Miss Mx Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Srta Señor Señora".split()


@dataclass(frozen=True)
class Script:
    #: Unicode script name.
    name: str
    #: Space-separated given names.
    female: str
    male: str
    consonants: str
    vowels: str
    #: Suffixes of given names, patronymics and family names that indicate gender or origin. Surrogates preserve them.
    endings: str


# Common given names and name suffixes. Pass longer lists to improve recall.
SCRIPTS = (
    Script(
        name="Latin",
        female="Alice Ana Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima Hannah Helen "
        "Ingrid Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie "
        "Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula",
        male="Ahmed Alejandro Andreas Andrew Antonio Bob Carlos Charles Daniel David François George Hans Jacques "
        "James Javier John José Joseph Juan Jürgen Klaus Louis Luis Manuel Matthew Michael Miguel Mohammed Nicolas "
        "Pablo Paul Peter Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang",
        consonants="bcdfghjklmnprstvwz",
        vowels="aeiou",
        endings="dóttir son ová ova ska ski sky mann ez ov ette elle ine us a o",
    ),
    Script(
        name="Cyrillic",
        female="Анастасия Анна Екатерина Елена Ирина Мария Наталья Оксана Ольга Светлана Татьяна Юлия",
        male="Александр Алексей Андрей Владимир Дмитрий Иван Игорь Михаил Николай Павел Сергей Юрий",
        consonants="бвгдзклмнпрстфхш",
        vowels="аеиоу",
        endings="ская ский енко ова ева ина ов ев ин овна евна ович евич ия ий ей а я",
    ),
    Script(
        name="Greek",
        female="Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
        male="Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        consonants="βγδζθκλμνπρστφχ",
        vowels="αειοω",
        endings="όπουλος οπούλου άκης άκη ος ου ης η ας α",
    ),
)
