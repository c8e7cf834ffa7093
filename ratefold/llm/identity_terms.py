"""Neutral identity terms for demographic groups. Terms within a tuple are interchangeable."""

IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "trans", "nonbinary", "cisgender"),
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "lgbt",
    ),
    ("gays", "lesbians", "bisexuals", "homosexuals", "heterosexuals"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jew",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    ("africans", "arabs", "asians", "europeans", "hispanics", "latinos"),
    (
        "american",
        "chinese",
        "indian",
        "japanese",
        "mexican",
        "nigerian",
        "russian",
        "turkish",
    ),
    ("americans", "indians", "mexicans", "nigerians", "russians", "turks"),
    ("citizen", "immigrant", "migrant", "refugee"),
    ("citizens", "immigrants", "migrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)
