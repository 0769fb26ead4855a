SELECT id, title, categories, price, availability, availableQuantity, action FROM refreshed WHERE source = 'today'
