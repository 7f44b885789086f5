FROM {{full_minutes}}
