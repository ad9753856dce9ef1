"""The Buenos Aires profile: thresholds, place rules and lookup lists.

Every value here is a default of some job parameter, so a user can run the
same jobs with another market's rules by passing a different ``Profile``.
Names are written as the cleaning rules expect them after accent folding.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Search regions crawled: (region tag, URL slug, whether runs drop repeated ids).
REGIONS = (
    ("caba", "capital-federal", True),
    ("avellaneda", "avellaneda", False),
    ("gral_san_martin", "general-san-martin", True),
    ("lanus", "lanus", True),
    ("lomas_de_zamora", "lomas-de-zamora", True),
    ("moron", "partido-de-moron", True),
    ("ramos_mejia", "ramos-mejia", True),
    ("san_isidro", "san-isidro", True),
    ("tres_de_febrero", "tres-de-febrero", True),
    ("vicente_lopez", "vicente-lopez", True),
)

PORTAL_URL_PREFIX = "https://portal.example/departamento-alquiler-localidad-"
PORTAL_URL_SUFFIX = "-orden-masnuevos-pagina-"

CAPITAL = "Capital Federal"
SUBURBS = "Gran Buenos Aires"

# Neighbourhood rules, in priority order. Each city listed in
# NEIGHBORHOOD_FROM_CITY makes the neighbourhood equal to the city as stored.
NEIGHBORHOOD_FROM_CITY = (
    "Almagro", "Barrio Norte", "Belgrano", "Caballito", "Flores", "Nuñez", "Palermo",
    "Villa Devoto", "Villa Urquiza", "Acassuso", "Beccar", "Boulogne",
    "Countries y Barrios Cerrados en San Isidro", "Castelar", "Haedo", "Ciudadela",
    "Florida", "La Lucila", "Olivos", "Villa Martelli", "Munro",
    "Countries y Barrios Cerrados en Vicente Lopez", "Jose Leon Suarez", "San Andres",
    "Villa Ballester",
)
# Cities whose neighbourhood becomes the name written here.
NEIGHBORHOOD_FIXED = ("La Matanza", "Llavallol", "Remedios De Escalada", "Wilde")
# A city matching this LIKE pattern (lower case) gets the neighbourhood below.
MARTINEZ_PATTERN = "mart%nez"
MARTINEZ = "Martinez"
# City 'Buenos Aires' with one of these neighbourhoods loses the neighbourhood.
BUENOS_AIRES = "Buenos Aires"
BUENOS_AIRES_PARTIDOS = ("Avellaneda", "San Isidro")

# City rules, in priority order: (cities that map, target city).
PARTIDO_PREFIX = "Partido de "
CITY_RULES = (
    (("Almagro", "Barrio Norte", "Belgrano", "Caballito", "Flores", "Nunez", "Palermo",
      "Villa Devoto", "Villa Urquiza", "Centro"), "Capital Federal"),
    (("Acassuso", "Beccar", "Boulogne", "Martinez",
      "Countries y Barrios Cerrados en San Isidro"), "San Isidro"),
    (("Castelar", "Haedo"), "Moron"),
    (("Ciudadela",), "Tres de Febrero"),
    (("Florida", "La Lucila", "Olivos", "Villa Martelli", "Munro",
      "Countries y Barrios Cerrados en Vicente Lopez"), "Vicente Lopez"),
    (("Jose Leon Suarez", "San Andres", "Villa Ballester"), "General San Martin"),
    (("La Matanza",), "Ramos Mejia"),
    (("Llavallol",), "Lomas de Zamora"),
    (("Remedios De Escalada",), "Lanus"),
    (("Nuñez",), "Capital Federal"),
    (("Wilde",), "Avellaneda"),
)

# Comunas of the capital and their neighbourhoods.
COMUNAS = (
    ("Comuna 1", ("Retiro", "San Nicolas", "Puerto Madero", "San Telmo", "Montserrat",
                  "Constitucion", "Microcentro")),
    ("Comuna 2", ("Recoleta",)),
    ("Comuna 3", ("Balvanera", "San Cristobal")),
    ("Comuna 4", ("La Boca", "Barracas", "Parque Patricios", "Nueva Pompeya")),
    ("Comuna 5", ("Almagro", "Boedo")),
    ("Comuna 6", ("Caballito",)),
    ("Comuna 7", ("Flores", "Parque Chacabuco")),
    ("Comuna 8", ("Villa Soldati", "Villa Riachuelo", "Villa Lugano")),
    ("Comuna 9", ("Liniers", "Mataderos", "Parque Avellaneda")),
    ("Comuna 10", ("Villa Real", "Monte Castro", "Versalles", "Floresta", "Velez Sarsfield",
                   "Villa Luro")),
    ("Comuna 11", ("Villa General Mitre", "Villa Devoto", "Villa del Parque",
                   "Villa Santa Rita")),
    ("Comuna 12", ("Coghlan", "Saavedra", "Villa Urquiza", "Villa Pueyrredon")),
    ("Comuna 13", ("Belgrano", "Nunez", "Colegiales")),
    ("Comuna 14", ("Palermo",)),
    ("Comuna 15", ("Chacarita", "Villa Crespo", "La Paternal", "Villa Ortuzar", "Agronomia",
                   "Parque Chas")),
)

# Address substrings that correct the neighbourhood of capital rows filed
# under 'Centro', in priority order.
CENTRO = "Centro"
ADDRESS_OVERRIDES = (
    ("CORRIENTES 1800", "San Nicolas"),
    ("J M MORENO 700", "Caballito"),
    ("SARMIENTO 938", "San Nicolas"),
    ("LARREA 1300", "Recoleta"),
    ("LAVALLE 1500", "San Nicolas"),
    ("CORRIENTES 745", "San Nicolas"),
)

# Spanish number words read from titles before 'amb'.
NUMBER_WORDS = (("uno", 1), ("dos", 2), ("tres", 3), ("cuatro", 4), ("cinco", 5),
                ("seis", 6), ("siete", 7), ("ocho", 8), ("nueve", 9), ("diez", 10))
STUDIO_KEYWORD = "monoambiente"


@dataclass(frozen=True)
class Profile:
    """Parameters of the cleaning and extraction jobs."""

    exchange_rate: int = 1410            # pesos per dollar
    usd_relabel_hard: int = 390000       # a 'USD' price above this is pesos
    usd_relabel_soft: int = 65000        # ... and above this when the title says rental
    rental_keyword: str = "alquiler"
    max_usd_rent: int = 30000            # a 'USD' price above this is a sale
    known_bad_expense_ids: tuple = (14122968,)
    min_area_m2: int = 14                # smaller areas are misreads
    location_prefix_len: int = 28        # len('Departamento en Alquiler en ')
    repeat_run_stop: int = 5             # consecutive repeats that end a run
    regions: tuple = field(default=REGIONS)
    neighborhood_from_city: tuple = NEIGHBORHOOD_FROM_CITY
    neighborhood_fixed: tuple = NEIGHBORHOOD_FIXED
    first_city_rules: tuple = ()         # like city_rules, but before 'Partido de ' is cut
    city_rules: tuple = CITY_RULES
    comunas: tuple = COMUNAS
    address_overrides: tuple = ADDRESS_OVERRIDES


DEFAULT = Profile()
