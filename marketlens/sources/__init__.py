from marketlens.sources.tables import (
    ATTRIBUTES_SCHEMA,
    HOUSEHOLDS_SCHEMA,
    LOOKUP_SCHEMA,
    REQUESTS_SCHEMA,
    read_dma_lookup,
    read_households,
    read_person_attributes,
    read_profile_requests,
    table_path,
)
