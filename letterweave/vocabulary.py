"""The classes and predicates of the knowledge graph, as prefixed names."""

# Namespace IRIs for the standard prefixes.
STANDARD_NAMESPACES = {
    "dct:": "http://purl.org/dc/terms/",
    "owl:": "http://www.w3.org/2002/07/owl#",
    "rdf:": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "skos:": "http://www.w3.org/2004/02/skos/core#",
    "xsd:": "http://www.w3.org/2001/XMLSchema#",
}

LETTER = ":Letter"
RECORD = ":MetadataRecord"
ACTOR = ":ProvidedActor"

TYPE = "rdf:type"
LABEL = "skos:prefLabel"
SOURCE = "dct:source"

# Predicates for letters and their catalogue records.
AUTHOR = ":was_authored_by"
RECIPIENT = ":was_addressed_to"
METADATA = ":metadata"
SENDING_DATE = ":sending_date"
SENT_FROM = ":was_sent_from"
SENT_TO = ":was_sent_to"
LANGUAGE = "dct:language"
FONDS = ":fonds"
ESTIMATED_YEAR = ":estimated_year"

# Predicates for proxies (archive-specific records of an actor) and their time spans.
PROXY_FOR = ":proxy_for"
BIRTH = ":birthDate"
DEATH = ":deathDate"
SPAN_BEGIN = "crm:P82a_begin_of_the_begin"
SPAN_END = "crm:P82b_end_of_the_end"
BORN_IN = ":was_born_in_location"
DIED_AT = ":died_at_location"
OCCUPATION = "bioc:has_occupation"

# Predicates for actors.
OUT_DEGREE = ":out_degree"
IN_DEGREE = ":in_degree"
CORRESPONDENCES = ":num_correspondences"
FLORUIT = ":floruit"
GENDER = "bioc:has_gender"
SAME_AS = "owl:sameAs"
