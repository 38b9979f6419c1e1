SELECT DISTINCT id, version_text, name, domain, industry, city, country FROM company_changes
