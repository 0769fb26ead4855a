SELECT id, title, categories, price, availability, availableQuantity FROM refreshed WHERE source = 'files'
