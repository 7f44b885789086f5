FROM {{bulk_pages}}
