"""Car-rental warehouse: raw feeds loaded into a Kimball star and a Data Vault, and queried."""
