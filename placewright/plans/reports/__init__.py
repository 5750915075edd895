"""Reports on cached geocoder responses and the scraped records that use them."""
