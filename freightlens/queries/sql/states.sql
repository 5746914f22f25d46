-- The code, name and region of each Brazilian state.
SELECT *
FROM (
    VALUES
        ('SP', 'São Paulo', 'Southeast'),
        ('RJ', 'Rio de Janeiro', 'Southeast'),
        ('MG', 'Minas Gerais', 'Southeast'),
        ('ES', 'Espírito Santo', 'Southeast'),
        ('RS', 'Rio Grande do Sul', 'South'),
        ('SC', 'Santa Catarina', 'South'),
        ('PR', 'Paraná', 'South'),
        ('BA', 'Bahia', 'Northeast'),
        ('PE', 'Pernambuco', 'Northeast'),
        ('CE', 'Ceará', 'Northeast'),
        ('MA', 'Maranhão', 'Northeast'),
        ('PB', 'Paraíba', 'Northeast'),
        ('RN', 'Rio Grande do Norte', 'Northeast'),
        ('AL', 'Alagoas', 'Northeast'),
        ('SE', 'Sergipe', 'Northeast'),
        ('PI', 'Piauí', 'Northeast'),
        ('PA', 'Pará', 'North'),
        ('AM', 'Amazonas', 'North'),
        ('RO', 'Rondônia', 'North'),
        ('AC', 'Acre', 'North'),
        ('AP', 'Amapá', 'North'),
        ('RR', 'Roraima', 'North'),
        ('TO', 'Tocantins', 'North'),
        ('DF', 'Distrito Federal', 'Central-West'),
        ('GO', 'Goiás', 'Central-West'),
        ('MT', 'Mato Grosso', 'Central-West'),
        ('MS', 'Mato Grosso do Sul', 'Central-West')
) AS states(state, full_name, known_region)
