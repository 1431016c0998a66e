SELECT DISTINCT account FROM outlets WHERE importance IS DISTINCT FROM 'international'
