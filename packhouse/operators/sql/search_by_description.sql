SELECT * FROM software_package WHERE contains(lower(strip_accents(description)), 'graphics')
