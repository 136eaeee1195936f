"""Rule data that drives classification, keys, scoring and page mining.

Everything a team would tune for another region or trade lives here, so
that changing the target market needs no code change.  A ``Profile`` is
immutable; operators compile its lists into Spark literals and regexes.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Search-query keywords and the category each one implies, checked in this
# order; the first keyword contained in the lower-cased query wins.
QUERY_KEYWORD_CATEGORIES: tuple[tuple[str, str], ...] = (
    ("dentist", "dentist"),
    ("dental", "dentist"),
    ("orthodontist", "orthodontist"),
    ("periodontist", "periodontist"),
    ("endodontist", "endodontist"),
    ("oral surgeon", "oral_surgery"),
    ("optometrist", "optometry"),
    ("ophthalmologist", "optometry"),
    ("dermatologist", "dermatology"),
    ("skin care", "dermatology"),
    ("podiatrist", "podiatry"),
    ("urgent care", "urgent_care"),
    ("physical therapy", "physical_therapy"),
    ("physiotherapist", "physical_therapy"),
    ("occupational therapy", "occupational_therapy"),
    ("mental health", "mental_health_group"),
    ("pediatrician", "pediatrics"),
    ("obgyn", "obgyn"),
    ("ent doctor", "ent"),
    ("allergy", "allergy"),
    ("chiropractor", "chiropractic"),
    ("wellness center", "wellness_center"),
    ("orthopedic", "orthopedic"),
    ("pain management", "pain_management"),
    ("radiology", "radiology"),
    ("sports medicine", "sports_medicine"),
    ("audiologist", "audiology"),
    ("hearing aid", "audiology"),
    ("sleep clinic", "sleep_clinic"),
    ("med spa", "med_spa"),
    ("acupuncture", "acupuncture"),
    ("weight loss", "weight_loss"),
    ("medical clinic", "medical_clinic"),
)

# Place primary type -> category, used as the fallback and for vetoes.
PRIMARY_TYPE_CATEGORIES: dict[str, str] = {
    "doctor": "medical_clinic",
    "dentist": "dentist",
    "dental_clinic": "dentist",
    "physiotherapist": "physical_therapy",
    "chiropractor": "chiropractic",
    "medical_clinic": "medical_clinic",
    "health": "medical_clinic",
    "hospital": "hospital_system",
    "pharmacy": "pharmacy",
    "veterinary_care": "veterinary",
    "gym": "gym",
    "university": "university",
    "spa": "cosmetic_spa",
    "beauty_salon": "beauty_salon",
    "hair_care": "beauty_salon",
    "fitness_center": "gym",
    "hotel": "hotel",
    "store": "retail_store",
    "consultant": "consultant",
    "corporate_office": "institutional",
}

# Primary types that override the query keyword unless the name sounds medical.
VETO_TYPES: tuple[str, ...] = (
    "spa", "beauty_salon", "hair_care", "hotel", "fitness_center",
    "gym", "store", "consultant", "corporate_office",
)

# Substrings of a lower-cased name that lift a veto ("med " has a trailing space).
MEDICAL_NAME_KEYWORDS: tuple[str, ...] = (
    "medical", "med ", "clinic", "health", "doctor", "physician",
    "dental", "dermatol", "therapy", "ophthalmol", "surgical",
    "orthop", "chiro", "pediatr", "urolog", "cardio", "oncol",
    "neurol", "gastro", "pulmon", "psych", "pharm",
)

# Whole-word phrases marking an institution rather than a practice.
INSTITUTIONAL_PHRASES: tuple[str, ...] = (
    "surgery center", "surgical center", "imaging center",
    "medical center", "regional hospital",
)

# Substrings that keep an institutional-sounding name a practice.
INSTITUTIONAL_EXEMPT: tuple[str, ...] = ("oral", "dental", "eye", "dermatol", "pain", "spine")

# Tenant fit per category: 1 best, 2 good, 3 possible (also the default), 0 skip.
CATEGORY_FIT: dict[str, int] = {
    "dentist": 1, "orthodontist": 1, "urgent_care": 1,
    "physical_therapy": 1, "chiropractic": 1, "optometry": 1,
    "med_spa": 1, "dermatology": 1,
    "pediatrics": 2, "audiology": 2, "allergy": 2,
    "weight_loss": 2, "pain_management": 2, "podiatry": 2,
    "oral_surgery": 2, "sleep_clinic": 2, "wellness_center": 2,
    "obgyn": 3, "ent": 3, "orthopedic": 3, "acupuncture": 3,
    "mental_health_group": 3, "occupational_therapy": 3, "radiology": 3,
    "sports_medicine": 3, "periodontist": 3, "endodontist": 3,
    "medical_clinic": 3,
    "hospital_system": 0, "home_health": 0, "solo_counselor": 0,
    "veterinary": 0, "university": 0, "gym": 0, "pharmacy": 0,
    "cosmetic_spa": 0, "beauty_salon": 0, "hotel": 0,
    "retail_store": 0, "consultant": 0, "institutional": 0,
}

# Display labels that are not simply the code in title case.
SPECIAL_LABELS: dict[str, str] = {
    "mental_health_group": "Mental Health",
    "obgyn": "OB/GYN",
    "ent": "ENT",
    "allergy": "Allergy & Immunology",
}

# Website domains of hospital systems; never retail prospects.
HOSPITAL_DOMAINS: tuple[str, ...] = (
    "missionhealth.org", "missionhealthphysicians.org", "adventhealth.com",
    "pardeehospital.org", "mahec.net", "novanthealth.org", "va.gov",
    "wncchs.org", "appalachianmountainhealth.org",
)

# Typed searches (included type = term), then free-text searches, in plan order.
TYPED_SEARCH_TERMS: tuple[str, ...] = ("doctor", "dentist", "physiotherapist", "chiropractor")
TEXT_SEARCH_TERMS: tuple[str, ...] = (
    "orthodontist", "oral surgeon", "optometrist", "ophthalmologist",
    "dermatologist", "podiatrist", "urgent care", "physical therapy",
    "occupational therapy", "mental health clinic", "pediatrician", "OBGYN",
    "ENT doctor", "allergy clinic", "medical clinic", "dental clinic",
    "skin care clinic", "wellness center", "periodontist", "endodontist",
    "orthopedic doctor", "pain management clinic", "radiology imaging center",
    "sports medicine", "audiologist hearing aid", "sleep clinic", "med spa",
    "acupuncture", "weight loss clinic",
)

# Legal suffixes deleted from lower-cased names, in this order, without word boundaries.
NAME_SUFFIXES: tuple[str, ...] = (
    ", pc", ", pa", ", pllc", ", llc", ", inc", ", md",
    ", dds", ", dmd", ", do", ", od", " pc", " pa", " pllc",
)

# Words that start a branch tail after a dash or bar ("Acme Dental - North").
BRANCH_WORDS: tuple[str, ...] = (
    "asheville", "arden", "hendersonville", "fletcher",
    "weaverville", "black mountain", "brevard", "waynesville", "canton",
    "north", "south", "east", "west", "downtown",
)

# Unit designators skipped in building keys.
UNIT_WORDS: tuple[str, ...] = ("suite", "ste", "unit", "apt", "room", "rm", "bldg", "building")

# Street type spellings and their abbreviations.
STREET_TYPES: tuple[tuple[str, str], ...] = (
    ("street", "st"), ("avenue", "ave"), ("road", "rd"),
    ("drive", "dr"), ("boulevard", "blvd"), ("lane", "ln"),
    ("court", "ct"), ("place", "pl"), ("parkway", "pkwy"),
    ("highway", "hwy"), ("circle", "cir"),
)

# Clinician credentials (whole words) and titles (at the start) that mark a person's name.
CREDENTIALS: tuple[str, ...] = (
    "MD", "DDS", "DMD", "DO", "PA-C", "PA", "NP", "FNP", "OD", "DPM", "DC", "PT", "DPT",
    "LCSW", "LPC", "PhD", "PsyD", "MAGD", "FAGD", "MHS", "MPT", "FACS", "RN", "APRN", "CNM",
    "FAAD", "FAAOS", "Jr", "Sr", "III", "IV",
)
TITLES: tuple[str, ...] = ("Dr", "Mr", "Ms", "Mrs")

# Link or heading text containing one of these marks a multi-location practice.
SIGNAL_KEYWORDS: tuple[str, ...] = (
    "locations", "our offices", "find us", "our locations",
    "clinic locations", "office locations", "multiple locations",
    "our practices", "find a location",
)

# Street suffixes recognised in page text when counting addresses.
PAGE_STREET_SUFFIXES: tuple[str, ...] = (
    "St", "Ave", "Rd", "Dr", "Blvd", "Ln", "Way", "Ct", "Pl", "Pkwy", "Hwy",
)

# Site paths fetched for each website, in order; the home page is shown as "/".
SITE_PATHS: tuple[str, ...] = ("", "/contact", "/contact-us", "/about", "/about-us")

# Junk emails: lower-cased value contains / starts with / ends with one of these.
JUNK_EMAIL_CONTAINS: tuple[str, ...] = (
    "@example.com", "@sentry", "@wix.com", "@wixpress.com", "@squarespace.com",
    "@wordpress.com", "@godaddy.com", "@mailchimp.com", "@hubspot.com",
    "@constantcontact.com", "noreply@", "no-reply@",
)
JUNK_EMAIL_PREFIXES: tuple[str, ...] = (
    "user@domain.com", "example@", "your@email.com", "email@email.com",
    "first.last@company.com", "test@", "hi@mystore.com", "xx@", "filler@",
)
JUNK_EMAIL_SUFFIXES: tuple[str, ...] = (
    ".png", ".jpg", ".gif", ".svg", ".css", ".js", ".webp", ".avif",
)

# Drive-time zone labels with their exclusive upper bounds in minutes.
DRIVE_ZONES: tuple[tuple[float, str], ...] = (
    (10.0, "<10 min"), (15.0, "10-15 min"), (20.0, "15-20 min"), (float("inf"), "20+ min"),
)


@dataclass(frozen=True)
class Profile:
    """Market profile: where the property is and how listings are judged."""

    origin_lat: float = 35.4444
    origin_lng: float = -82.5366
    earth_radius_miles: float = 3958.8
    metres_per_mile: float = 1609.34
    road_factor: float = 1.4
    assumed_mph: float = 30.0
    max_drive_minutes: float = 45.0
    close_pair_miles: float = 0.062
    route_batch_size: int = 25
    capped_result_count: int = 60
    description_max_chars: int = 500
    address_signal_min: int = 3
    tier_a_warn_low: int = 5
    tier_a_warn_high: int = 200
    query_keywords: tuple[tuple[str, str], ...] = QUERY_KEYWORD_CATEGORIES
    primary_type_categories: dict[str, str] = field(default_factory=lambda: dict(PRIMARY_TYPE_CATEGORIES))
    veto_types: tuple[str, ...] = VETO_TYPES
    medical_name_keywords: tuple[str, ...] = MEDICAL_NAME_KEYWORDS
    institutional_phrases: tuple[str, ...] = INSTITUTIONAL_PHRASES
    institutional_exempt: tuple[str, ...] = INSTITUTIONAL_EXEMPT
    category_fit: dict[str, int] = field(default_factory=lambda: dict(CATEGORY_FIT))
    special_labels: dict[str, str] = field(default_factory=lambda: dict(SPECIAL_LABELS))
    hospital_domains: tuple[str, ...] = HOSPITAL_DOMAINS
    typed_search_terms: tuple[str, ...] = TYPED_SEARCH_TERMS
    text_search_terms: tuple[str, ...] = TEXT_SEARCH_TERMS
    name_suffixes: tuple[str, ...] = NAME_SUFFIXES
    branch_words: tuple[str, ...] = BRANCH_WORDS
    unit_words: tuple[str, ...] = UNIT_WORDS
    street_types: tuple[tuple[str, str], ...] = STREET_TYPES
    credentials: tuple[str, ...] = CREDENTIALS
    titles: tuple[str, ...] = TITLES
    signal_keywords: tuple[str, ...] = SIGNAL_KEYWORDS
    page_street_suffixes: tuple[str, ...] = PAGE_STREET_SUFFIXES
    site_paths: tuple[str, ...] = SITE_PATHS
    junk_email_contains: tuple[str, ...] = JUNK_EMAIL_CONTAINS
    junk_email_prefixes: tuple[str, ...] = JUNK_EMAIL_PREFIXES
    junk_email_suffixes: tuple[str, ...] = JUNK_EMAIL_SUFFIXES
    drive_zones: tuple[tuple[float, str], ...] = DRIVE_ZONES

    def category_codes(self) -> list[str]:
        """Every category code the rules can produce or score, in fit-table order."""
        return list(self.category_fit)

    def category_label(self, code: str) -> str:
        """Display label of a known category code."""
        if code in self.special_labels:
            return self.special_labels[code]
        return " ".join(part.capitalize() for part in code.split("_"))


DEFAULT_PROFILE = Profile()
