-- The default holidays, each with the day after it.
WITH holidays AS (
    SELECT holiday, unnest(dates)::DATE AS celebrated_on
    FROM (
        VALUES
            ('Ano Novo', ['2017-01-01', '2018-01-01']),
            ('Carnaval', ['2016-02-08', '2017-02-27', '2018-02-12']),
            ('Tiradentes', ['2016-04-21', '2017-04-21']),
            ('Dia do Trabalhador', ['2016-05-01', '2017-05-01']),
            ('Independência', ['2016-09-07', '2017-09-07']),
            ('Nossa Senhora Aparecida', ['2016-10-12', '2017-10-12']),
            ('Finados', ['2016-11-02', '2017-11-02']),
            ('Proclamação da República', ['2016-11-15', '2017-11-15']),
            ('Black Friday', ['2016-11-25', '2017-11-24']),
            ('Natal', ['2016-12-25', '2017-12-25'])
    ) AS calendar(holiday, dates)
)
SELECT celebrated_on + holiday_offset::INTEGER AS order_date, holiday, holiday_offset
FROM (SELECT *, unnest([0, 1])::BIGINT AS holiday_offset FROM holidays)
